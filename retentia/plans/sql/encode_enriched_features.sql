-- uses: enriched_features
SELECT
    contract_id, age,
    (region = 'curitiba')::BIGINT AS region_code,
    (billing_method != 'Boleto')::BIGINT AS billing_method_code,
    (COLUMNS('^(mesh_.|club|video_.|insurance|loyal)$') = 'Sim')::BIGINT AS "\1_code",
    speed_number, credit_score, income, total_tickets, negative_tickets, contract_value
FROM enriched_features
