-- uses: assignments
SELECT
    model_version, clusters,
    count(DISTINCT cluster_id) AS used_clusters,
    count(contract_row) AS contracts,
    coalesce(sum(distance), 0)::BIGINT AS cost,
    count(*) FILTER (equally_near > 1) AS unclassifiable,
    unclassifiable / count(*) * 100 AS unclassifiable_pct,
    unclassifiable_pct <= 5 AS meets_target
FROM (SELECT model_version, count(*) AS clusters FROM segment_modes GROUP BY model_version)
LEFT JOIN assignments USING (model_version)
GROUP BY model_version, clusters
