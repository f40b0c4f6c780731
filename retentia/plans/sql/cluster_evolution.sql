-- uses: snapshot_clusters
WITH grid AS (
    SELECT snapshot_date, unnest((SELECT list(cluster_id) FROM stored_modes WHERE is_latest)) AS cluster_id
    FROM (SELECT DISTINCT snapshot_date FROM snapshot_clusters)
),
counted AS (
    SELECT
        snapshot_date, cluster_id,
        count(contract_row) AS contracts,
        contracts / sum(contracts) OVER (PARTITION BY snapshot_date) * 100 AS share_pct,
        count(*) FILTER (churn_status != 'ativo') / nullif(contracts, 0) * 100 AS churn_pct
    FROM grid LEFT JOIN snapshot_clusters USING (snapshot_date, cluster_id)
    GROUP BY snapshot_date, cluster_id
),
followed AS (
    SELECT *, contracts - lag(contracts) OVER months AS net_change,
        abs(share_pct - first(share_pct) OVER months) AS moved
    FROM counted
    WINDOW months AS (PARTITION BY cluster_id ORDER BY snapshot_date)
)
SELECT * EXCLUDE (moved), sum(moved) OVER (PARTITION BY snapshot_date) / 200 AS mix_shift,
    mix_shift > 0.1 AS needs_reclustering
FROM followed
