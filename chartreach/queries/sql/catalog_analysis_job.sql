WITH q1 AS {{chart_longevity_sql}}, q2 AS {{feature_profile_sql}},
     q3 AS {{stream_correlation_sql}}, q4 AS {{stream_concentration_sql}}
FROM {{answers_in_long_form}}
