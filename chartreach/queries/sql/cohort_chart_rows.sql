WITH year_rows AS (SELECT * FROM {{chart_rows}} WHERE in_year)
SELECT track_id, title, chart_rank, chart_date, artist, url, region, chart, trend, streams,
       url IN (SELECT url FROM year_rows WHERE in_origin AND url IS NOT NULL) AS same_url
FROM year_rows
WHERE track_id IN {{cohort_tracks}}
