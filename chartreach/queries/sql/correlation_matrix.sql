SELECT row_number() OVER (ORDER BY cnt DESC, region)::INTEGER AS position, region,
       corr_dance AS danceability, corr_energy AS energy, corr_tempo AS tempo, corr_valence AS valence
FROM {{stream_correlation}}
WHERE COLUMNS(*) IS NOT NULL
QUALIFY position <= 20
