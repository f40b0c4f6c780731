-- uses: cluster_business_metrics
WITH entries AS (
    SELECT cluster_id, unnest(['value', 'churn']) AS ranking, unnest([value_mean, churn_pct]) AS metric_value
    FROM cluster_business_metrics
)
SELECT
    ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY metric_value DESC, cluster_id))::INTEGER AS place,
    cluster_id,
    coalesce(persona, 'Cluster ' || cluster_id) AS persona,
    metric_value
FROM entries LEFT JOIN personas USING (cluster_id)
WHERE metric_value IS NOT NULL
QUALIFY place <= 3
