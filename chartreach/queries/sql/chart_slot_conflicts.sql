SELECT *, CASE WHEN distinct_rows = 1 THEN 'repeat' WHEN track_count > 1 THEN 'clash' ELSE 'restated' END AS kind
FROM (
    SELECT day AS chart_date, region, chart, place AS chart_rank,
           count() AS row_count,
           count(DISTINCT [title, c.chart_rank, artist, url, trend, streams]) AS distinct_rows,
           count(DISTINCT nullif(track_id, '')) AS track_count
    FROM {{chart_rows}} AS c
    WHERE day IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND place IS NOT NULL
    GROUP BY day, region, chart, place
)
WHERE row_count >= 2
