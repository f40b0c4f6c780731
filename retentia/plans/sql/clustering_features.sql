-- uses: model_rows
SELECT
    contract_id, value_band, tenure_band, region, speed_band, support_profile, churn_status, client_type,
    due_day_band, product_type, product_channel, contract_value, tenure_months, speed_number, total_tickets,
    negative_tickets, resolved_tickets
FROM model_rows
