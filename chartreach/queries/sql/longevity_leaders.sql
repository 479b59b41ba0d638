SELECT row_number() OVER (ORDER BY avg_chart_days DESC, region)::INTEGER AS position, *
FROM {{chart_longevity}}
WHERE COLUMNS(*) IS NOT NULL
QUALIFY position <= 20
