SELECT region, strftime(chart_date, '%Y-%m') AS ym, sum(streams)::BIGINT AS total_streams,
       count(DISTINCT track_id) AS track_count,
       sum(danceability * streams) / sum(streams) AS danceability,
       sum(energy * streams) / sum(streams) AS energy,
       sum(tempo * streams) / sum(streams) AS tempo,
       sum(valence * streams) / sum(streams) AS valence,
       sum(acousticness * streams) / sum(streams) AS acousticness
FROM {{prepare_joined_table}}
WHERE chart_date IS NOT NULL AND region IS NOT NULL AND streams > 0
GROUP BY region, ym
