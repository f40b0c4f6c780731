-- uses: scored_rows
WITH before_tickets AS (
    SELECT DISTINCT ON (contract_row) contract_row, cluster_id AS initial_cluster
    FROM (
        SELECT
            contract_row,
            row_values[:4] || ['sem_atendimento'] || row_values[6:] AS untouched,
            unnest((SELECT list(m) FROM stored_modes m WHERE is_latest), max_depth := 2)
        FROM scored_rows
    )
    ORDER BY len([i FOR i IN range(1, 11) IF untouched[i] != mode_values[i]]), cluster_id
)
SELECT contract_id, total_tickets, negative_tickets, support_profile, initial_cluster, cluster_id, risk
FROM scored_rows JOIN before_tickets USING (contract_row)
WHERE total_tickets > 0
