WITH days AS (
    SELECT track_id, region, chart, day, max(plays) AS plays
    FROM {{entries}}
    WHERE chart IS NOT NULL AND plays > 0
    GROUP BY ALL
)
SELECT track_id, region, chart, today.day AS chart_date, today.plays AS streams,
       count()::INTEGER AS baseline_days, avg(earlier.plays) AS baseline,
       today.plays / avg(earlier.plays) AS ratio
FROM days AS today JOIN days AS earlier USING (track_id, region, chart)
WHERE today.day - earlier.day BETWEEN 1 AND 7
GROUP BY track_id, region, chart, today.day, today.plays
HAVING count() >= 4 AND today.plays::HUGEINT * count() >= 2 * sum(earlier.plays)
