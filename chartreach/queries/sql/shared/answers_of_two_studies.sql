-- The four answers in long form, for two origins.
SELECT 'korea' AS study, * FROM {{analysis_job}}
UNION ALL
SELECT 'global', * FROM {{analysis_job(global)}}
