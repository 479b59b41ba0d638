WITH viral AS (SELECT track_id, region, min(day) AS day FROM {{entries}} WHERE chart LIKE 'viral50%' GROUP BY ALL),
ranked AS (SELECT track_id, region, min(day) AS day FROM {{entries}} WHERE chart LIKE 'top200%' GROUP BY ALL)
SELECT region, count() AS viral_first, count(ranked.day) AS converted, converted / viral_first AS conversion_rate,
       avg(ranked.day - viral.day) AS mean_lead_days
FROM viral LEFT JOIN ranked USING (track_id, region)
WHERE ranked.day IS NULL OR viral.day < ranked.day
GROUP BY region
