-- uses: snapshot_clusters
SELECT
    snapshot_date, contract_id, from_cluster, s.cluster_id AS to_cluster,
    coalesce(earlier.risk, 'N/A') AS from_risk,
    churn_status, later.recommended_action
FROM snapshot_clusters s
JOIN personas later ON later.cluster_id = s.cluster_id AND later.risk = 'ALTO'
LEFT JOIN personas earlier ON earlier.cluster_id = from_cluster
WHERE from_cluster IS NOT NULL AND from_risk != 'ALTO'
