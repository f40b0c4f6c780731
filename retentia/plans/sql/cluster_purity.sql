-- uses: cluster_categories
SELECT
    cluster_id, feature,
    first(category ORDER BY contracts DESC, category) AS top_category,
    max(contracts / members) AS purity,
    sum(contracts / members * log2(members / contracts)) AS entropy_bits,
    coalesce(max(contracts) FILTER (category = mode_values[place]), 0) = max(contracts) AS mode_holds
FROM cluster_categories JOIN stored_modes USING (cluster_id)
WHERE is_latest
GROUP BY cluster_id, feature
