-- uses: assignments
-- Every contract row with its features, its cluster under the latest model and that cluster's persona.
SELECT
    m.*, a.model_version, a.cluster_id, a.row_values,
    coalesce(p.persona, 'Cluster ' || a.cluster_id) AS persona,
    coalesce(p.risk, 'N/A') AS risk,
    p.recommended_action
FROM model_rows m
JOIN assignments a ON a.contract_row = m.contract_row AND a.is_latest
LEFT JOIN personas p ON p.cluster_id = a.cluster_id
