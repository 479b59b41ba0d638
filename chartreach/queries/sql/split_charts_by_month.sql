WITH shaped AS (
    SELECT *, try_strptime(replace(split_part(chart_date, ' ', 1), '/', '-'), '%Y-%m-%d') AS day
    FROM charts
    WHERE chart_date >= '0001' AND regexp_full_match(
        chart_date,
        '[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'
    )
)
SELECT strftime(day, '%Y-%m') AS ym, * EXCLUDE (day) REPLACE (strftime(day, '%Y-%m-%d') AS chart_date)
FROM shaped
WHERE day IS NOT NULL
