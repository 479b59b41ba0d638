SELECT *, std_streams / nullif(avg_streams, 0) AS cv
FROM (
    SELECT track_id, title,
           count(DISTINCT region) FILTER (streams IS NOT NULL) AS country_count,
           avg(streams) AS avg_streams,
           stddev_pop(streams) AS std_streams
    FROM {{analysis_view}}
    GROUP BY ALL
)
WHERE country_count >= 5
ORDER BY round(cv, 12) DESC NULLS LAST, track_id, title NULLS FIRST
LIMIT 30
