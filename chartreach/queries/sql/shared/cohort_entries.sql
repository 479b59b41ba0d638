-- The cohort's entries of the year.
SELECT * FROM {{entries}} WHERE year(day) = 2021 AND track_id IN {{cohort_tracks}}
