WITH second_export AS (WITH charts AS (FROM charts_reexport) FROM {{split_charts_by_month}}),
both_exports AS (
    SELECT *, false AS is_new FROM {{split_charts_by_month}} WHERE ym IN (SELECT ym FROM second_export)
    UNION ALL
    SELECT *, true FROM second_export
),
entries AS (
    SELECT ym, region, chart, chart_date, {{track_id(url)}} AS track_id,
           list_sort(list([title, chart_rank, artist, url, trend, streams]) FILTER (NOT is_new)) AS earlier,
           list_sort(list([title, chart_rank, artist, url, trend, streams]) FILTER (is_new)) AS later,
           sum(if(is_new, 1, -1) * {{bigint(streams)}}) AS change
    FROM both_exports
    GROUP BY ALL
)
SELECT ym, region,
       count() FILTER (earlier IS NULL) AS added,
       count() FILTER (later IS NULL) AS withdrawn,
       count() FILTER (earlier IS DISTINCT FROM later) - added - withdrawn AS revised,
       count() FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged,
       coalesce(sum(change), 0)::BIGINT AS stream_change
FROM entries
GROUP BY ym, region
