SELECT region, COLUMNS('corr_.*'), cnt FROM {{region_statistics}} WHERE cnt > 100
