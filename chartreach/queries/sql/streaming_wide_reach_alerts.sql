SELECT track_id, min(day) OVER in_order AS first_day, region AS fifth_region, day AS reached_day,
       (day - min(day) OVER in_order)::INTEGER AS days_to_reach
FROM {{arrivals}}
WINDOW in_order AS (PARTITION BY track_id ORDER BY day, region)
QUALIFY row_number() OVER in_order = 5
