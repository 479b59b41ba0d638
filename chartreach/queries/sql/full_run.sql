WITH archive AS (SELECT * EXCLUDE (ym) FROM {{split_charts_by_month}})
FROM (
    WITH charts AS (FROM archive)
    SELECT 'monthly_charts' AS output, count(*) AS row_count FROM charts
    UNION ALL SELECT 'joined', count(*) FROM {{prepare_joined_table}}
    UNION ALL SELECT 'q1', count(*) FROM {{chart_longevity}}
    UNION ALL SELECT 'q2', count(*) FROM {{feature_profile}}
    UNION ALL SELECT 'q3', count(*) FROM {{stream_correlation}}
    UNION ALL SELECT 'q4', count(*) FROM {{stream_concentration}}
    UNION ALL SELECT 'sql_q1', count(*) FROM {{chart_longevity_sql}}
    UNION ALL SELECT 'sql_q2', count(*) FROM {{feature_profile_sql}}
    UNION ALL SELECT 'sql_q3', count(*) FROM {{stream_correlation_sql}}
    UNION ALL SELECT 'sql_q4', count(*) FROM {{stream_concentration_sql}}
    UNION ALL SELECT 'longevity_leaders', count(*) FROM {{longevity_leaders}}
    UNION ALL SELECT 'normalized_profile', count(*) FROM {{normalized_profile}}
    UNION ALL SELECT 'correlation_matrix', count(*) FROM {{correlation_matrix}}
    UNION ALL SELECT 'concentration_extremes', count(*) FROM {{concentration_extremes}}
    UNION ALL SELECT 'clustered_tracks', count(*) FROM {{joined_tracks}}
)
