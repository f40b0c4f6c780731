-- uses: model_rows
SELECT
    contract_id, trade_name, creation_date, contract_value, tenure_months, total_tickets, value_band, tenure_band,
    region, speed_band, support_profile, churn_status, client_type, due_day_band, product_type, product_channel
FROM model_rows
