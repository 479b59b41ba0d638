SELECT track_id,
       if(track_id IN (SELECT id FROM features), 'incomplete', 'absent') AS reason,
       count() AS lost_rows,
       count(DISTINCT region) AS region_count,
       sum(plays)::BIGINT AS lost_streams
FROM {{chart_rows}}
WHERE in_year AND track_id <> '' AND track_id IN {{cohort_tracks}}
    AND track_id NOT IN (SELECT track_id FROM {{catalogue_tracks}})
GROUP BY track_id
