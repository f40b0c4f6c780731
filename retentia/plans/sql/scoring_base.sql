-- uses: usable_contracts, ticket_counts
SELECT
    c.contract_id, customer_name, customer_doc, contract_status, contract_type, contract_value, city, neighborhood,
    final_product, speed, product_type, product_channel, contract_amount, due_day, cancellation_reason, churn_type,
    client_type, creation_date, installation_date, cancellation_date, end_date,
    coalesce(t.total_tickets, 0) AS total_tickets,
    coalesce(t.negative_tickets, 0) AS negative_tickets,
    coalesce(t.resolved_tickets, 0) AS resolved_tickets,
    coalesce(t.had_ticket, 0) AS had_ticket,
    (EXISTS (
        SELECT 1 FROM cancellations x WHERE x.contract_id = c.contract_id AND x.contract_cancellation_date IS NOT NULL
    ))::INTEGER AS cancelled_flag
FROM usable_contracts c
LEFT JOIN ticket_counts t ON t.contract_id = c.contract_id
