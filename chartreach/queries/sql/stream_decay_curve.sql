WITH placed AS (
    SELECT *, ((day - min(day) OVER (PARTITION BY track_id, region)) // 7)::INTEGER AS week
    FROM {{cohort_entries}}
    WHERE plays > 0
),
weeks AS (SELECT track_id, region, week, sum(plays) AS plays FROM placed GROUP BY ALL),
openings AS (
    SELECT track_id, region, plays AS opening, count() OVER (PARTITION BY region) AS entered
    FROM weeks
    WHERE week = 0
)
SELECT region, week, count() AS track_count, count() / min(entered) AS retention,
       median(plays / opening) AS median_ratio
FROM weeks JOIN openings USING (track_id, region)
GROUP BY ALL
