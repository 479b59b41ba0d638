WITH totals AS (
    SELECT track_id, region, sum(streams) AS total
    FROM {{prepare_joined_table}}
    WHERE streams > 0 AND lower(trim(region, ' ')) <> 'global'
    GROUP BY ALL
),
differences AS (
    SELECT track_id, sum(abs(a.total - b.total)) AS difference
    FROM totals AS a JOIN totals AS b USING (track_id)
    GROUP BY ALL
)
SELECT track_id, count() AS country_count, sum(total)::BIGINT AS total_streams,
       stddev_samp(total) / avg(total) AS cv, min(difference) / (2 * count() * sum(total)) AS gini,
       first(region ORDER BY total DESC, region) AS top_region, max(total) / sum(total) AS top_share
FROM totals JOIN differences USING (track_id)
GROUP BY track_id
HAVING country_count >= 5
