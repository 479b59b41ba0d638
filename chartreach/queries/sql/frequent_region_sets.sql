WITH RECURSIVE members AS (SELECT DISTINCT track_id, region FROM {{cohort_entries}} WHERE NOT in_origin),
baskets AS (SELECT count(DISTINCT track_id) AS n FROM members),
items AS (SELECT track_id, region, count() OVER (PARTITION BY region) / n AS support FROM members, baskets),
subsets(track_id, regions, independent) AS (
    SELECT track_id, [region], support FROM items
    UNION ALL
    SELECT track_id, list_append(regions, region), independent * support
    FROM subsets JOIN items USING (track_id)
    WHERE len(regions) < 4 AND region > regions[-1]
)
SELECT regions, count() AS track_count, count() / n AS support, count() / n / min(independent) AS lift
FROM subsets, baskets
WHERE len(regions) >= 2
GROUP BY regions, n
HAVING count() >= 2 AND 50 * count() >= n
