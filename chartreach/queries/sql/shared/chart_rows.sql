-- Every chart row, with the readings of its text.
SELECT *,
       {{track_id(url)}} AS track_id,
       {{day(chart_date)}} AS day,
       {{integer(chart_rank)}} AS place,
       {{bigint(streams)}} AS plays,
       starts_with(chart_date, '2021') AS in_year,
       contains(lower(region), {{origin}}) AS in_origin
FROM charts
