WITH of_charts AS (
    SELECT 'charts' AS table_name, count() AS checked_rows,
           count() FILTER (day IS NULL) AS bad_date,
           count() FILTER (coalesce(track_id, '') = '') AS no_track_id,
           count() FILTER (region IS NULL) AS no_region,
           count() FILTER (coalesce(place, 0) NOT BETWEEN 1 AND 200) AS bad_rank,
           count() FILTER (streams IS NOT NULL AND coalesce(plays, -1) < 0) AS bad_streams,
           count() - (SELECT count() FROM (SELECT DISTINCT * FROM charts)) AS repeated_row
    FROM {{chart_rows}}
),
of_features AS (
    SELECT 'features' AS table_name, count() AS checked_rows,
           count() FILTER (id IS NULL) AS no_id,
           count() FILTER (NOT has_audio) AS bad_audio,
           count(id) - count(DISTINCT id) AS repeated_id
    FROM {{feature_rows}}
)
SELECT table_name, rule, failed_rows, checked_rows
FROM (FROM of_charts UNION ALL BY NAME FROM of_features)
UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
