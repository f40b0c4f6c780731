-- uses: snapshot_clusters
SELECT
    snapshot_date, from_cluster, cluster_id AS to_cluster,
    count(*) AS contracts,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_cluster) * 100 AS share_pct
FROM snapshot_clusters
WHERE from_cluster IS NOT NULL
GROUP BY snapshot_date, from_cluster, cluster_id
