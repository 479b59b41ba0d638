WITH first_load AS {{month_totals}},
second_load AS (WITH charts AS (FROM charts_reexport) FROM {{month_totals}})
SELECT * EXCLUDE (day_count) FROM first_load WHERE ym NOT IN (SELECT ym FROM second_load)
UNION ALL
SELECT * EXCLUDE (day_count) FROM second_load
