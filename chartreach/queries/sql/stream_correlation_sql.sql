SELECT region,
       {{stream_correlation(danceability)}} AS corr_dance,
       {{stream_correlation(energy)}} AS corr_energy,
       {{stream_correlation(tempo)}} AS corr_tempo,
       {{stream_correlation(valence)}} AS corr_valence,
       count() AS cnt
FROM (SELECT * FROM {{analysis_view}} WHERE streams IS NOT NULL)
GROUP BY ALL
HAVING cnt > 100
