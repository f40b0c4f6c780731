WITH filled AS (
    SELECT contract_id, coalesce(COLUMNS(* EXCLUDE (contract_id))::VARCHAR, 'UNKNOWN') FROM contracts
    WHERE contract_id IS NOT NULL
)
SELECT
    contract_id,
    dense_rank() OVER (ORDER BY contract_type) - 1 AS contract_type_code,
    dense_rank() OVER (ORDER BY client_type) - 1 AS client_type_code,
    dense_rank() OVER (ORDER BY business_sector) - 1 AS business_sector_code,
    dense_rank() OVER (ORDER BY city) - 1 AS city_code,
    dense_rank() OVER (ORDER BY product_type) - 1 AS product_type_code,
    dense_rank() OVER (ORDER BY product_channel) - 1 AS product_channel_code,
    dense_rank() OVER (ORDER BY cancellation_reason) - 1 AS cancellation_reason_code,
    dense_rank() OVER (ORDER BY churn_type) - 1 AS churn_type_code
FROM filled
