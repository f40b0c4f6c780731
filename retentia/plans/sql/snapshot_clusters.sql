-- uses: snapshot_rows, stored_modes
-- Every snapshot row with its nearest mode under the latest model, and its cluster a month before.
WITH listed AS (
    SELECT contract_row, contract_id, snapshot_date, churn_status, [
        value_band, tenure_band, region, speed_band, support_profile, churn_status, client_type, due_day_band,
        product_type, product_channel
    ] AS row_values
    FROM snapshot_rows
),
nearest AS (
    SELECT DISTINCT ON (contract_row, snapshot_date) contract_row, contract_id, snapshot_date, churn_status, cluster_id
    FROM (SELECT *, unnest((SELECT list(m) FROM stored_modes m WHERE is_latest), max_depth := 2) FROM listed)
    ORDER BY len([i FOR i IN range(1, 11) IF row_values[i] != mode_values[i]]), cluster_id
)
SELECT *, lag(cluster_id) OVER (PARTITION BY contract_row ORDER BY snapshot_date) AS from_cluster FROM nearest
