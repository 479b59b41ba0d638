SELECT c.track_id, c.title, c.chart_rank, c.day AS chart_date, c.artist, c.url, c.region, c.chart, c.trend,
       c.plays AS streams, f.* EXCLUDE (id, audio, has_audio)
FROM {{chart_rows}} AS c
JOIN {{feature_rows}} AS f ON f.id = c.track_id
WHERE c.in_year AND f.has_audio AND c.track_id IN {{cohort_tracks}}
