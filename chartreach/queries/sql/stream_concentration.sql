SELECT *, std_streams / nullif(avg_streams, 0) AS cv
FROM (
    SELECT track_id, title,
           count(DISTINCT region) FILTER (streams IS NOT NULL) AS country_count,
           avg(streams) AS avg_streams,
           stddev_samp(streams) AS std_streams
    FROM {{prepare_joined_table}}
    GROUP BY ALL
)
WHERE country_count >= 5
