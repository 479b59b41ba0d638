WITH merged_charts AS {{merge_chart_updates}}, merged_features AS {{merge_feature_updates}},
earlier AS {{answers_of_two_studies}},
later AS (WITH charts AS (FROM merged_charts), features AS (FROM merged_features) FROM {{answers_of_two_studies}})
SELECT study, result, region, track_id, title, measure,
       max(value) FILTER (NOT is_new) AS old_value, max(value) FILTER (is_new) AS new_value,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'kept' ELSE 'removed' END AS status
FROM (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY ALL
