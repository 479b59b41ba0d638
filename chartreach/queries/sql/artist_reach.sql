SELECT artist_id, count(DISTINCT track_id) AS track_count, count(DISTINCT region) AS region_count,
       sum(if(plays > 0, plays, 0))::BIGINT AS total_streams,
       sum(if(plays > 0 AND NOT in_origin, plays, 0)) / nullif(total_streams, 0) AS abroad_share
FROM {{cohort_entries}} JOIN (SELECT DISTINCT track_id, artist_id FROM {{credits}}) USING (track_id)
WHERE lower(trim(region, ' ')) <> 'global'
GROUP BY artist_id
