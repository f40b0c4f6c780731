-- uses: scored_rows
SELECT
    cluster_id,
    current_promotion AS promotion,
    count(*) AS contracts,
    count(*) FILTER (churn_status != 'ativo') / count(*) * 100 AS churn_pct,
    coalesce(sum(contract_value) FILTER (churn_status = 'ativo'), 0) AS retained_value,
    max(if(current_promotion IS NULL, churn_pct, NULL)) OVER (PARTITION BY cluster_id) AS baseline_churn_pct
FROM scored_rows
GROUP BY cluster_id, current_promotion
QUALIFY current_promotion IS NOT NULL
