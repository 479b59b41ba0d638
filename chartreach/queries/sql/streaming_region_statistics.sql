SELECT * FROM {{region_statistics}}
