WITH measured AS (
    SELECT region, streams, danceability, energy, tempo, valence
    FROM {{prepare_joined_table}}
    WHERE streams IS NOT NULL AND region IS NOT NULL
),
-- The rows up to a value, minus half of those equal to it, are its mean rank less a constant.
ranked AS (
    SELECT region,
           count() OVER (PARTITION BY region ORDER BY streams)
           - count() OVER (PARTITION BY region, streams) / 2 AS streams,
           count() OVER (PARTITION BY region ORDER BY danceability)
           - count() OVER (PARTITION BY region, danceability) / 2 AS danceability,
           count() OVER (PARTITION BY region ORDER BY energy)
           - count() OVER (PARTITION BY region, energy) / 2 AS energy,
           count() OVER (PARTITION BY region ORDER BY tempo)
           - count() OVER (PARTITION BY region, tempo) / 2 AS tempo,
           count() OVER (PARTITION BY region ORDER BY valence)
           - count() OVER (PARTITION BY region, valence) / 2 AS valence
    FROM measured
)
SELECT region,
       {{stream_correlation(danceability)}} AS corr_dance,
       {{stream_correlation(energy)}} AS corr_energy,
       {{stream_correlation(tempo)}} AS corr_tempo,
       {{stream_correlation(valence)}} AS corr_valence,
       count() AS cnt
FROM ranked
GROUP BY region
HAVING cnt > 100
