-- One row for each number of the tables q1 to q4.
SELECT result, region, track_id, title, measure, value::DOUBLE AS value
FROM (
    SELECT 'q1' AS result, * FROM q1 UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE region)))
    UNION ALL BY NAME
    SELECT 'q2' AS result, * FROM q2 UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE region)))
    UNION ALL BY NAME
    SELECT 'q3' AS result, * FROM q3 UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE region)))
    UNION ALL BY NAME
    SELECT 'q4' AS result, *
    FROM q4 UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (track_id, title))))
)
