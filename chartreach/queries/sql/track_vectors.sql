SELECT track_id, raw_values, scaled_values FROM {{scaled_tracks}} WHERE in_cohort
