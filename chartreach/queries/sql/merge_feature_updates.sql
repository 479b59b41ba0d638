WITH complete AS (
    WITH features AS (FROM feature_updates)
    SELECT update_id FROM {{feature_rows}} WHERE id IS NOT NULL AND has_audio
),
winners AS (
    SELECT * EXCLUDE (update_id, received_at), update_id
    FROM feature_updates SEMI JOIN complete USING (update_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM features ANTI JOIN winners USING (id)
