-- uses: scored_rows
SELECT contract_id, model_version, cluster_id, persona, risk, recommended_action, TIMESTAMP '2025-09-22' AS predicted_at
FROM scored_rows
