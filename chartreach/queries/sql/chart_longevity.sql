SELECT region, avg(chart_days) AS avg_chart_days, avg(chart_entries) AS avg_chart_entries, count() AS track_count
FROM {{chart_spans}}
GROUP BY ALL
