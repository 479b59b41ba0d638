WITH year_rows AS (SELECT * FROM {{chart_rows}} WHERE in_year)
SELECT title, place AS chart_rank, chart_date, artist, url, region, chart, trend, plays AS streams,
       track_id, danceability, energy, tempo, valence
FROM year_rows
JOIN {{feature_rows}} ON id = track_id
WHERE url IN (SELECT url FROM year_rows WHERE in_origin)
