-- uses: model_rows
-- The only band that has no declared place is desconhecido, so it follows the declared ones.
SELECT
    contract_id,
    list_position(['muito_baixo', 'baixo', 'medio', 'alto', 'muito_alto', 'desconhecido'], value_band)::BIGINT - 1
        AS value_band_code,
    list_position(['muito_novo', 'novo', 'medio', 'antigo', 'muito_antigo', 'desconhecido'], tenure_band)::BIGINT - 1
        AS tenure_band_code,
    list_position(['interior', 'curitiba'], region)::BIGINT - 1 AS region_code,
    list_position(['baixa', 'media', 'alta', 'muito_alta', 'ultra', 'desconhecido'], speed_band)::BIGINT - 1
        AS speed_band_code,
    list_position(['sem_atendimento', 'com_atendimento', 'problematico'], support_profile)::BIGINT - 1
        AS support_profile_code,
    list_position(['ativo', 'solicitou_cancel', 'cancelado'], churn_status)::BIGINT - 1 AS churn_status_code,
    dense_rank() OVER (ORDER BY client_type) - 1 AS client_type_code,
    list_position(['inicio_mes', 'meio_mes', 'fim_mes', 'desconhecido'], due_day_band)::BIGINT - 1 AS due_day_band_code,
    dense_rank() OVER (ORDER BY product_type) - 1 AS product_type_code,
    dense_rank() OVER (ORDER BY product_channel) - 1 AS product_channel_code
FROM model_rows
