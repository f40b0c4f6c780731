-- uses: scored_rows
SELECT
    (row_number() OVER (ORDER BY contract_id, customer_name NULLS LAST, cluster_id))::INTEGER AS row_rank,
    contract_id, customer_name, cluster_id, persona,
    count(*) OVER () AS high_risk_total
FROM scored_rows
WHERE risk = 'ALTO'
QUALIFY row_rank <= 10
