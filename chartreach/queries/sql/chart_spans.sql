SELECT track_id, title, region,
       (max(chart_date) - min(chart_date))::INTEGER AS chart_days,
       count(*) AS chart_entries
FROM {{prepare_joined_table}}
GROUP BY ALL
HAVING count(*) >= 2
