WITH days AS (
    SELECT track_id, day, title
    FROM {{chart_rows}}
    WHERE day IS NOT NULL AND title IS NOT NULL AND track_id <> ''
    GROUP BY track_id, day, title
    QUALIFY row_number() OVER (PARTITION BY track_id, day ORDER BY count() DESC, title) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY day)
              - row_number() OVER (PARTITION BY track_id, title ORDER BY day) AS run
    FROM days
),
versions AS (SELECT track_id, title, run, min(day) AS valid_from, count() AS charted_days FROM runs GROUP BY ALL)
SELECT track_id, row_number() OVER in_order::INTEGER AS version, title, valid_from,
       lead(valid_from) OVER in_order AS valid_to, charted_days
FROM versions
WINDOW in_order AS (PARTITION BY track_id ORDER BY valid_from)
