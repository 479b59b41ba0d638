WITH releases AS (
    SELECT track_id, min(released) FILTER (released >= 1000) AS released
    FROM (SELECT track_id, {{integer(song_year)}} AS released FROM {{prepare_joined_table}})
    GROUP BY track_id
)
SELECT CASE WHEN released >= 2021 THEN 'new' WHEN released = 2020 THEN 'last_year'
            WHEN released < 2020 THEN 'older' ELSE 'unknown' END AS release_age,
       region, avg(chart_days) AS avg_chart_days, avg(chart_entries) AS avg_chart_entries, count() AS track_count
FROM {{chart_spans}} JOIN releases USING (track_id)
GROUP BY ALL
