SELECT region, count() AS track_count, avg(chart_days) AS avg_chart_days,
       stddev_samp(chart_days) / sqrt(count()) AS standard_error,
       (sum(chart_days) + 10 * min(overall)) / (count() + 10) AS shrunk_chart_days
FROM (SELECT *, avg(chart_days) OVER () AS overall FROM {{chart_spans}} WHERE chart_days >= 0 AND region IS NOT NULL)
GROUP BY region
