WITH arrivals AS (SELECT * FROM {{arrivals}} WHERE track_id IN {{cohort_tracks}}),
origins AS (SELECT track_id, min(day) AS origin_day FROM arrivals WHERE in_origin GROUP BY ALL)
SELECT region, count() AS track_count,
       count() FILTER (day < origin_day) AS earlier,
       count() FILTER (day = origin_day) AS same_day,
       count() FILTER (day > origin_day) AS later,
       avg(day - origin_day) AS mean_lag, median(day - origin_day) AS median_lag
FROM arrivals JOIN origins USING (track_id)
WHERE NOT in_origin
GROUP BY region
