-- The narrow form of the joined table.
SELECT track_id, title, chart_date, region, chart, streams, danceability, energy, tempo, valence, acousticness
FROM {{prepare_joined_table}}
