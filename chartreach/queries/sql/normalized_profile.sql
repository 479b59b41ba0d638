WITH busiest AS (
    SELECT row_number() OVER (ORDER BY cnt DESC, region)::INTEGER AS position, region,
           round(dance, 13) AS d, round(energy, 13) AS e, round(tempo, 11) AS t
    FROM {{feature_profile}}
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY position <= 20
)
SELECT position, region,
       (d - min(d) OVER ()) / nullif(max(d) OVER () - min(d) OVER (), 0) AS danceability,
       (e - min(e) OVER ()) / nullif(max(e) OVER () - min(e) OVER (), 0) AS energy,
       (t - min(t) OVER ()) / nullif(max(t) OVER () - min(t) OVER (), 0) AS tempo
FROM busiest
