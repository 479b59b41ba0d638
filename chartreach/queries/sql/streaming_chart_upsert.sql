SELECT day AS chart_date, region, chart, track_id, update_id, received_at, title,
       {{integer(chart_rank)}} AS chart_rank, {{bigint(streams)}} AS streams, versions
FROM {{latest_chart_updates}}
