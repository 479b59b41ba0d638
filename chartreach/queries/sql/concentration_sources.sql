WITH measured AS (
    SELECT track_id, region, streams, avg(streams) OVER (PARTITION BY track_id, region) AS regional_mean
    FROM {{prepare_joined_table}}
    WHERE streams IS NOT NULL AND lower(trim(region, ' ')) <> 'global'
)
SELECT track_id, count(DISTINCT region) AS country_count,
       stddev_pop(regional_mean) / nullif(avg(streams), 0) AS regional_cv,
       stddev_pop(streams - regional_mean) / nullif(avg(streams), 0) AS temporal_cv,
       var_pop(regional_mean) / nullif(var_pop(streams), 0) AS regional_share
FROM measured
GROUP BY track_id
HAVING country_count >= 5
