WITH stays AS (
    SELECT track_id, region, (max(day) - min(day))::INTEGER AS days, max(day) = DATE '2021-12-31' AS cut_off
    FROM {{cohort_entries}}
    GROUP BY ALL
),
steps AS (
    SELECT region, duration_days,
           count() FILTER (days >= duration_days) AS at_risk,
           count() FILTER (days = duration_days AND NOT cut_off) AS ended,
           count() FILTER (days = duration_days AND cut_off) AS censored
    FROM (SELECT DISTINCT region, days AS duration_days FROM stays) JOIN stays USING (region)
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY region ORDER BY duration_days) AS survival FROM steps
