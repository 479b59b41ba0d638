WITH used AS (SELECT * FROM {{entries}} WHERE chart IS NOT NULL AND place >= 1),
best AS (SELECT track_id, region, chart, day, min(place) AS today FROM used GROUP BY ALL),
shifted AS (SELECT track_id, region, chart, day + 1 AS day, today AS yesterday FROM best)
SELECT region, trend,
       CASE WHEN yesterday IS NULL THEN 'NEW' WHEN today < yesterday THEN 'UP'
            WHEN today > yesterday THEN 'DOWN' ELSE 'SAME' END AS move,
       count() AS row_count
FROM used
JOIN best USING (track_id, region, chart, day)
LEFT JOIN shifted USING (track_id, region, chart, day)
GROUP BY ALL
