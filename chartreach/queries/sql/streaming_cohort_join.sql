SELECT * FROM {{joined_plays}}
