-- uses: model_rows, stored_modes
-- Every contract row with its nearest mode under each version, and how many modes are that near.
WITH listed AS (
    SELECT contract_row, contract_id, [
        value_band, tenure_band, region, speed_band, support_profile, churn_status, client_type, due_day_band,
        product_type, product_channel
    ] AS row_values
    FROM model_rows
),
measured AS (
    SELECT *, len([i FOR i IN range(1, 11) IF row_values[i] != mode_values[i]])::INTEGER AS distance
    FROM (SELECT *, unnest((SELECT list(m) FROM stored_modes m), max_depth := 2) FROM listed)
)
SELECT *, count(*) OVER (PARTITION BY contract_row, model_version, distance) AS equally_near
FROM measured
QUALIFY row_number() OVER (PARTITION BY contract_row, model_version ORDER BY distance, cluster_id) = 1
