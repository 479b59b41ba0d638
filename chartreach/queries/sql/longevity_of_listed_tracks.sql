SELECT region, avg(chart_days) AS avg_chart_days, avg(chart_entries) AS avg_chart_entries, count() AS track_count
FROM {{yearly_spans}}
WHERE chart_year = 2021 AND track_id IN (SELECT {{track_id(url)}} FROM listed_urls)
GROUP BY ALL
