WITH totals AS (
    SELECT region, strftime(day, '%Y-%m') AS ym, track_id,
           sum(plays)::BIGINT AS total_streams, count(DISTINCT day) AS charted_days
    FROM {{entries}}
    WHERE plays > 0
    GROUP BY ALL
)
SELECT region, ym,
       row_number() OVER (PARTITION BY region, ym ORDER BY total_streams DESC, track_id)::INTEGER AS position,
       track_id, total_streams, charted_days, coalesce(track_id IN {{cohort_tracks}}, false) AS in_cohort
FROM totals
QUALIFY position <= 10
