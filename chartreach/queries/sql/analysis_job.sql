WITH q1 AS {{chart_longevity}}, q2 AS {{feature_profile}},
     q3 AS {{stream_correlation}}, q4 AS {{stream_concentration}}
FROM {{answers_in_long_form}}
