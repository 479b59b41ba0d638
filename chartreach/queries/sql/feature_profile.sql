SELECT region, favg(danceability) AS dance, favg(energy) AS energy, favg(tempo) AS tempo, count() AS cnt
FROM {{prepare_joined_table}}
GROUP BY ALL
