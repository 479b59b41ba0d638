WITH peaks AS (
    SELECT track_id, region, in_origin, min(place) AS best_rank, min(day) AS first_day,
           first(day ORDER BY place, day) AS peak_day
    FROM {{cohort_entries}}
    WHERE place >= 1
    GROUP BY ALL
)
SELECT track_id, region, best_rank, peak_day, (peak_day - first_day)::INTEGER AS days_to_peak,
       (peak_day - min(peak_day) FILTER (in_origin) OVER (PARTITION BY track_id))::INTEGER AS days_after_origin
FROM peaks
