WITH lists AS (
    SELECT id, list_filter(found, lambda artist, place: list_position(found, artist) = place) AS ids, names
    FROM (
        SELECT id, regexp_extract_all(artist_ids, '''([A-Za-z0-9]+)''', 1) AS found,
               regexp_extract_all(artists, '''[^'']*''|"[^"]*"') AS names
        FROM features WHERE id IS NOT NULL
    )
),
mentions AS (
    SELECT id AS track_id, ids[place] AS artist_id, place, if(len(ids) = len(names), names[place][2:-2], NULL) AS name
    FROM lists, unnest(generate_series(1, len(ids))) AS places(place)
),
names AS (
    SELECT artist_id, name FROM mentions WHERE name IS NOT NULL GROUP BY artist_id, name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
)
SELECT track_id, artist_id, min(place)::INTEGER AS position, any_value(names.name) AS artist_name,
       count(*) OVER (PARTITION BY artist_id) AS artist_tracks
FROM mentions LEFT JOIN names USING (artist_id) GROUP BY track_id, artist_id
