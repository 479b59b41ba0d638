-- The winning message of each chart key, and how many different messages the key has.
SELECT *, count(*) OVER (PARTITION BY day, region, chart, track_id) AS versions
FROM (SELECT DISTINCT *, {{day(chart_date)}} AS day, {{track_id(url)}} AS track_id FROM chart_updates)
WHERE day IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND track_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY day, region, chart, track_id ORDER BY received_at DESC, update_id DESC
) = 1
