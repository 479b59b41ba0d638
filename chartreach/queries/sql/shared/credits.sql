-- Each catalogue row's number and id, once for every artist that it credits.
SELECT number, id AS track_id,
       unnest(list_distinct(regexp_extract_all(artist_ids, '''([A-Za-z0-9]+)''', 1))) AS artist_id
FROM (SELECT *, dense_rank() OVER (ORDER BY id, artist_ids) AS number FROM features)
