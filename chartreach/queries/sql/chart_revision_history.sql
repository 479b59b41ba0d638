-- Builds each group's state on each of its days in full.
WITH messages AS (
    SELECT *, strftime(day, '%Y-%m') AS ym
    FROM (
        SELECT DISTINCT *, {{day(chart_date)}} AS day, {{track_id(url)}} AS track_id, {{bigint(streams)}} AS plays,
               DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INTEGER AS received_day
        FROM chart_updates
    )
    WHERE day IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND track_id <> ''
),
days AS (SELECT region, ym, received_day, count(*) AS updates FROM messages GROUP BY ALL),
moments AS (SELECT DISTINCT region, ym, unnest([received_day, received_day - 1]) AS known_on FROM days),
winners AS (
    FROM moments JOIN messages USING (region, ym) WHERE received_day <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY known_on, day, region, chart, track_id ORDER BY received_at DESC, update_id DESC
    ) = 1
),
states AS (
    SELECT region, ym, known_on, count(*) AS row_count, coalesce(sum(plays), 0)::BIGINT AS total
    FROM (
        SELECT region, ym, known_on, plays FROM winners
        UNION ALL
        SELECT region, ym, known_on, plays
        FROM (FROM moments JOIN (SELECT *, strftime(day, '%Y-%m') AS ym FROM {{chart_rows}}) USING (region, ym))
        ANTI JOIN winners USING (known_on, day, region, chart, track_id)
    )
    GROUP BY ALL
)
SELECT days.*, present.row_count, present.total AS total_streams,
       present.total - coalesce(earlier.total, 0) AS streams_change
FROM days
JOIN states present ON (present.region, present.ym, present.known_on) = (days.region, days.ym, received_day)
LEFT JOIN states earlier ON (earlier.region, earlier.ym, earlier.known_on) = (days.region, days.ym, received_day - 1)
