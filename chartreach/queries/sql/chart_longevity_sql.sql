SELECT region, avg({{day(latest)}} - {{day(earliest)}}) AS avg_chart_days, avg(n) AS avg_chart_entries,
       count() AS track_count
FROM (
    SELECT track_id, region, min(chart_date) AS earliest, max(chart_date) AS latest, count() AS n
    FROM {{analysis_view}}
    GROUP BY ALL
)
WHERE n >= 2
GROUP BY region
