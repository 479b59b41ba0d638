SELECT DISTINCT track_id FROM {{chart_rows}} WHERE in_year AND in_origin
