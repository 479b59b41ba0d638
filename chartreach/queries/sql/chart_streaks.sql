WITH runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY track_id, region ORDER BY day)::INTEGER AS run
    FROM {{entries}}
),
streaks AS (
    SELECT track_id, region, run, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day)::INTEGER AS streak_days, min(place) FILTER (place >= 1) AS best_rank
    FROM runs
    GROUP BY ALL
)
SELECT track_id, region, row_number() OVER in_order::INTEGER AS streak_number, first_day, last_day,
       streak_days, best_rank, (first_day - lag(last_day) OVER in_order - 1)::INTEGER AS days_away
FROM streaks
WINDOW in_order AS (PARTITION BY track_id, region ORDER BY first_day)
