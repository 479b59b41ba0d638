-- Every catalogue row, with its audio values as numbers.
SELECT *, list_count(audio) = 9 AS has_audio
FROM (
    SELECT *,
           [danceability, energy, tempo, valence, acousticness,
            loudness, speechiness, instrumentalness, liveness] AS audio
    FROM (
        SELECT * REPLACE (
            {{number(danceability)}} AS danceability,
            {{number(energy)}} AS energy,
            {{number(tempo)}} AS tempo,
            {{number(valence)}} AS valence,
            {{number(acousticness)}} AS acousticness,
            {{number(loudness)}} AS loudness,
            {{number(speechiness)}} AS speechiness,
            {{number(instrumentalness)}} AS instrumentalness,
            {{number(liveness)}} AS liveness
        )
        FROM features
    )
)
