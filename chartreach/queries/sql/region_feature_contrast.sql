WITH reached AS (SELECT DISTINCT track_id, region, true AS hit FROM {{prepare_joined_table}}),
sides AS (
    SELECT region, feature, hit, count() AS n, avg(value) AS mean,
           if(min(value) < max(value), var_samp(value), 0) AS variance
    FROM (FROM {{joined_tracks}} UNPIVOT (value FOR feature IN (danceability, energy, tempo, valence, acousticness)))
    CROSS JOIN (SELECT DISTINCT region FROM reached WHERE region IS NOT NULL)
    LEFT JOIN reached USING (track_id, region)
    GROUP BY ALL
    HAVING n >= 2
)
SELECT region, feature, r.n AS reached_tracks, m.n AS missed_tracks, r.mean AS reached_mean, m.mean AS missed_mean,
       (r.mean - m.mean) / nullif(sqrt(r.variance / r.n + m.variance / m.n), 0) AS t_statistic
FROM sides AS r JOIN sides AS m USING (region, feature)
WHERE r.hit AND m.hit IS NULL
