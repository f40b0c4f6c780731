-- uses: view_rows
SELECT
    (row_number() OVER (ORDER BY contract_id, contract_value NULLS LAST))::INTEGER AS row_rank,
    contract_id, contract_value, total_tickets, negative_tickets, support_profile, churn_status
FROM view_rows
QUALIFY row_rank <= 100
