SELECT region, date_trunc('week', day)::DATE AS week_start, count() AS row_count,
       sum(plays)::BIGINT AS total_streams, max(plays) AS peak_streams
FROM (SELECT DISTINCT * FROM {{chart_rows}})
WHERE day IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
