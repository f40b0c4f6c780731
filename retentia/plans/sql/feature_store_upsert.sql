-- uses: model_rows
SELECT DISTINCT ON (contract_id)
    contract_id, last_update, contract_value, value_band, region, speed_band, client_type, due_day_band, product_type,
    product_channel
FROM model_rows
ORDER BY ALL DESC NULLS LAST
