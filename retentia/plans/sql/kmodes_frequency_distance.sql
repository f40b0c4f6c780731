-- uses: cluster_categories
WITH typical AS (
    SELECT cluster_id, place, mode_values[place] AS mode_value,
        max(if(category = mode_values[place], contracts / members, 0)) AS fraction
    FROM cluster_categories JOIN stored_modes USING (cluster_id)
    WHERE is_latest
    GROUP BY cluster_id, place, mode_value
),
distances AS (
    SELECT
        contract_row, from_cluster, cluster_id AS to_cluster,
        sum(if(category = mode_value, 1 - fraction, 1)) AS distance
    FROM (
        SELECT contract_row, cluster_id AS from_cluster, unnest(range(1, 11)) AS place, unnest(row_values) AS category
        FROM scored_rows
    )
    JOIN typical USING (place)
    GROUP BY contract_row, from_cluster, to_cluster
    QUALIFY distance <= min(distance) OVER (PARTITION BY contract_row) + 1e-12
)
SELECT from_cluster, to_cluster, count(*) AS contracts, avg(distance) AS mean_distance
FROM (SELECT DISTINCT ON (contract_row) * FROM distances ORDER BY to_cluster)
GROUP BY from_cluster, to_cluster
