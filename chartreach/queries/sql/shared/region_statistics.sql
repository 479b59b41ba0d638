-- The means and correlations of each region, however small.
SELECT region, count() AS cnt, favg(danceability) AS dance, favg(energy) AS energy, favg(tempo) AS tempo,
       {{stream_correlation(danceability)}} AS corr_dance,
       {{stream_correlation(energy)}} AS corr_energy,
       {{stream_correlation(tempo)}} AS corr_tempo,
       {{stream_correlation(valence)}} AS corr_valence
FROM {{prepare_joined_table}}
GROUP BY region
