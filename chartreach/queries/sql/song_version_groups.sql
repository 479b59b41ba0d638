WITH RECURSIVE releases AS (
    SELECT DISTINCT track_id, nullif(lower(trim(title, ' ')), '') AS title,
           nullif(lower(trim(artist, ' ')), '') AS artist
    FROM {{chart_rows}}
    WHERE track_id <> ''
),
links AS (SELECT a.track_id AS a, b.track_id AS b FROM releases AS a JOIN releases AS b USING (title, artist)),
connected(track_id, other) AS (
    SELECT track_id, track_id FROM releases
    UNION
    SELECT track_id, b FROM connected JOIN links ON a = other
)
SELECT track_id, min(other) AS song_id, count() AS version_count FROM connected GROUP BY track_id
