-- What each month of the archive holds.
SELECT ym,
       count(*) AS row_count,
       count(DISTINCT chart_date) AS day_count,
       count(DISTINCT nullif({{track_id(url)}}, '')) AS track_count,
       sum({{bigint(streams)}})::BIGINT AS total_streams
FROM {{split_charts_by_month}}
GROUP BY ym
