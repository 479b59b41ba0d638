SELECT grouping(region, ym, chart)::INTEGER AS level, region, ym, chart,
       count() AS row_count, count(DISTINCT track_id) AS track_count, sum(streams)::BIGINT AS total_streams
FROM (SELECT *, strftime(chart_date, '%Y-%m') AS ym FROM {{prepare_joined_table}})
GROUP BY CUBE (region, ym, chart)
HAVING row_count > 0
