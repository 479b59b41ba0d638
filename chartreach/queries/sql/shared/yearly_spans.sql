-- The span of each track in each region and year.
SELECT year(day)::INTEGER AS chart_year, track_id, region, min(day) AS first_day, max(day) AS last_day,
       (max(day) - min(day))::INTEGER AS chart_days, count() AS chart_entries
FROM {{entries}}
GROUP BY ALL
HAVING chart_entries >= 2
