WITH merged_charts AS {{merge_chart_updates}}, merged_features AS {{merge_feature_updates}}
FROM (WITH charts AS (FROM merged_charts), features AS (FROM merged_features) FROM {{joined_plays}})
