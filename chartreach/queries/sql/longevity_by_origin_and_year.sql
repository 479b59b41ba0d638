WITH cohorts AS (SELECT DISTINCT year(day) AS chart_year, region AS origin, track_id FROM {{entries}})
SELECT chart_year::INTEGER AS chart_year, origin, region,
       avg(chart_days) AS avg_chart_days, avg(chart_entries) AS avg_chart_entries, count() AS track_count
FROM cohorts JOIN {{yearly_spans}} USING (chart_year, track_id)
GROUP BY ALL
