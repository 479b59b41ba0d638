WITH months AS (
    SELECT region, date_trunc('month', day) AS month,
           sum(if(track_id <> '' AND track_id IN {{cohort_tracks}}, plays, 0))::BIGINT AS cohort_streams,
           sum(plays)::BIGINT AS all_streams
    FROM {{chart_rows}}
    WHERE year(day) = 2021 AND region IS NOT NULL AND plays > 0
    GROUP BY ALL
)
SELECT m.region, strftime(m.month, '%Y-%m') AS ym, m.cohort_streams, m.all_streams,
       m.cohort_streams / m.all_streams AS share, p.cohort_streams / p.all_streams AS previous_share
FROM months AS m
LEFT JOIN months AS p ON p.region = m.region AND p.month + INTERVAL 1 MONTH = m.month
