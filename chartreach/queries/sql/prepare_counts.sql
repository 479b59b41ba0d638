SELECT (SELECT count(*) FROM {{cohort_tracks}}) AS cohort_size,
       (SELECT count(*) FROM {{prepare_joined_table}}) AS joined_rows
