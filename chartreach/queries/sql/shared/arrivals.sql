-- The first day of each track in each region.
SELECT track_id, region, in_origin, min(day) AS day FROM {{entries}} GROUP BY ALL
