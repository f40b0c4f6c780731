-- uses: scored_rows, feature_names
-- The rows of each cluster per feature and category, with the cluster's size.
SELECT
    cluster_id, place, feature, category,
    count(*) AS contracts,
    (sum(count(*)) OVER (PARTITION BY cluster_id, place))::BIGINT AS members
FROM (SELECT cluster_id, unnest(range(1, 11)) AS place, unnest(row_values) AS category FROM scored_rows)
JOIN feature_names USING (place)
GROUP BY cluster_id, place, feature, category
