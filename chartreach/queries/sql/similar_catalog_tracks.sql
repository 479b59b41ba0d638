WITH tracks AS {{scaled_tracks}},
pairs AS (
    SELECT q.track_id, c.track_id AS neighbour_id, list_distance(q.scaled_values, c.scaled_values) AS distance
    FROM tracks AS q, tracks AS c
    WHERE q.in_cohort AND NOT c.in_cohort
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY distance, neighbour_id)::INTEGER AS position,
       neighbour_id, distance
FROM pairs
QUALIFY position <= 10
