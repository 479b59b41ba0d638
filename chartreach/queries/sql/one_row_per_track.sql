SELECT track_id, title, chart_date, region, streams, danceability, energy, tempo, valence, acousticness
FROM {{prepare_joined_table}}
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY danceability, energy, tempo, valence, acousticness, chart_date, region, title, streams
) = 1
