WITH winners AS {{latest_chart_updates}}
SELECT title, chart_rank, chart_date, artist, url, region, chart, trend, streams, update_id FROM winners
UNION ALL
SELECT title, chart_rank, chart_date, artist, url, region, chart, trend, streams, NULL
FROM {{chart_rows}} ANTI JOIN winners USING (day, region, chart, track_id)
