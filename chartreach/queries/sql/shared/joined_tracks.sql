-- The tracks of the joined table.
SELECT * FROM {{catalogue_tracks}} WHERE track_id IN (SELECT track_id FROM {{prepare_joined_table}})
