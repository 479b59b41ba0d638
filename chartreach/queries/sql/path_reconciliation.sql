WITH t AS (SELECT * REPLACE (if(measure = 'dance', 'danceability', measure) AS measure) FROM {{analysis_job}}),
v AS {{catalog_analysis_job}}
SELECT coalesce(t.result, v.result) AS result,
       coalesce(t.region, v.region) AS region,
       coalesce(t.track_id, v.track_id) AS track_id,
       coalesce(t.title, v.title) AS title,
       coalesce(t.measure, v.measure) AS measure,
       t.value AS table_value,
       v.value AS view_value,
       CASE WHEN v.result IS NULL THEN 'table_only'
            WHEN t.result IS NULL THEN 'view_only'
            WHEN t.value IS NULL AND v.value IS NULL THEN 'same'
            WHEN abs(t.value - v.value) <= 1e-9 * greatest(1, abs(t.value), abs(v.value)) THEN 'same'
            ELSE 'differs' END AS status
FROM t
FULL JOIN v ON t.result = v.result AND t.measure = v.measure
    AND t.region IS NOT DISTINCT FROM v.region
    AND t.track_id IS NOT DISTINCT FROM v.track_id
    AND t.title IS NOT DISTINCT FROM v.title
