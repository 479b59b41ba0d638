SELECT region, favg(COLUMNS(['danceability', 'energy', 'tempo'])), count() AS cnt
FROM {{analysis_view}}
GROUP BY ALL
