WITH songs AS {{song_version_groups}},
spans AS (
    SELECT song_id, region, max(day) - min(day) AS days, count() AS entries, count(DISTINCT track_id) AS versions
    FROM {{entries}} JOIN songs USING (track_id)
    WHERE year(day) = 2021 AND song_id IN (SELECT song_id FROM songs WHERE track_id IN {{cohort_tracks}})
    GROUP BY ALL
)
SELECT region, avg(days) AS avg_chart_days, avg(entries) AS avg_chart_entries, count() AS song_count,
       count() FILTER (versions > 1) AS merged_songs
FROM spans
WHERE entries >= 2
GROUP BY region
