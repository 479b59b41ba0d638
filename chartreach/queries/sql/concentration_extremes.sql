SELECT type,
       row_number() OVER (PARTITION BY type ORDER BY sign * round(cv, 12), track_id, title)::INTEGER AS position,
       track_id, title, left(title, 30) AS label, left(title, 25) AS short_label, cv
FROM {{stream_concentration}}, (VALUES ('concentrated', -1), ('even', 1)) AS lists(type, sign)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY position <= 15
