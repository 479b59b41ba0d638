WITH copies AS (SELECT id, count() FILTER (has_audio) AS complete FROM {{feature_rows}} GROUP BY id),
marked AS (SELECT *, in_year AND track_id IN {{cohort_tracks}} AS member FROM {{chart_rows}})
SELECT region,
       count() AS all_rows,
       count() FILTER (in_year) AS year_rows,
       count() FILTER (member) AS cohort_rows,
       count() FILTER (member AND id IS NOT NULL) AS matched_rows,
       count() FILTER (member AND complete > 0) AS complete_rows,
       (SELECT count() FROM {{prepare_joined_table}} AS j WHERE j.region IS NOT DISTINCT FROM marked.region)
           AS joined_rows
FROM marked
LEFT JOIN copies ON id = track_id
GROUP BY region
