-- Each track that has a complete row, with the least of its measurements.
SELECT id AS track_id, danceability, energy, tempo, valence, acousticness, audio
FROM {{feature_rows}}
WHERE id IS NOT NULL AND has_audio
QUALIFY row_number() OVER (PARTITION BY id ORDER BY audio) = 1
