WITH cells AS (
    SELECT track_id, region, sum(if(plays > 0, plays, 0))::DOUBLE AS plays FROM {{cohort_entries}} GROUP BY ALL
),
sized AS (
    SELECT *, count() OVER market AS tracks, sqrt(sum(plays * plays) OVER market) AS norm
    FROM cells
    WINDOW market AS (PARTITION BY region)
)
SELECT a.region AS region_a, b.region AS region_b, count() AS shared_tracks,
       count() / (min(a.tracks + b.tracks) - count()) AS jaccard,
       sum(a.plays * b.plays) / nullif(min(a.norm * b.norm), 0) AS cosine
FROM sized AS a JOIN sized AS b ON a.track_id = b.track_id AND a.region < b.region
GROUP BY ALL
