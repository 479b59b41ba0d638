-- The chart rows with a day, a region and a track.
SELECT * FROM {{chart_rows}} WHERE day IS NOT NULL AND region IS NOT NULL AND track_id <> ''
