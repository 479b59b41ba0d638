WITH days AS (
    SELECT DISTINCT region, chart, day FROM {{chart_rows}}
    WHERE day IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
)
SELECT region, chart, day + 1 AS gap_start, following - 1 AS gap_end, (following - day - 1)::INTEGER AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY region, chart ORDER BY day) AS following FROM days)
WHERE following > day + 1
