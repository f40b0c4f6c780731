-- uses: usable_contracts, ticket_counts
-- Every usable contract row with the features of the model rules.
WITH measured AS (
    SELECT
        c.* REPLACE (
            coalesce(client_type, 'indefinido') AS client_type,
            coalesce(product_type, 'desconhecido') AS product_type,
            coalesce(product_channel, 'desconhecido') AS product_channel
        ),
        tenure_days / 30 AS tenure_months,
        try_cast(regexp_extract(speed, '[0-9]+') AS DOUBLE) AS speed_number,
        coalesce(due_day, 15) AS billed_day,
        coalesce(t.total_tickets, 0) AS total_tickets,
        coalesce(t.negative_tickets, 0) AS negative_tickets,
        coalesce(t.resolved_tickets, 0) AS resolved_tickets,
        coalesce(t.had_ticket, 0) AS had_ticket,
        (EXISTS (
            SELECT 1 FROM cancellations x
            WHERE x.contract_id = c.contract_id AND x.contract_cancellation_date IS NOT NULL
        ))::INTEGER AS cancelled_flag
    FROM usable_contracts c
    LEFT JOIN ticket_counts t ON t.contract_id = c.contract_id
)
SELECT
    *,
    CASE WHEN contract_value > 155 THEN 'muito_alto' WHEN contract_value > 135 THEN 'alto'
         WHEN contract_value > 120 THEN 'medio' WHEN contract_value > 105 THEN 'baixo'
         WHEN contract_value > 0 THEN 'muito_baixo' ELSE 'desconhecido' END AS value_band,
    CASE WHEN tenure_months > 73 THEN 'muito_antigo' WHEN tenure_months > 38 THEN 'antigo'
         WHEN tenure_months > 21 THEN 'medio' WHEN tenure_months > 10 THEN 'novo'
         WHEN tenure_months > 0 THEN 'muito_novo' ELSE 'desconhecido' END AS tenure_band,
    CASE WHEN city IN ('CURITIBA', 'Curitiba', 'curitiba') THEN 'curitiba' ELSE 'interior' END AS region,
    CASE WHEN speed_number > 700 THEN 'ultra' WHEN speed_number > 500 THEN 'muito_alta'
         WHEN speed_number > 300 THEN 'alta' WHEN speed_number > 100 THEN 'media'
         WHEN speed_number > 0 THEN 'baixa' ELSE 'desconhecido' END AS speed_band,
    CASE WHEN total_tickets = 0 THEN 'sem_atendimento' WHEN negative_tickets > 2 THEN 'problematico'
         ELSE 'com_atendimento' END AS support_profile,
    CASE WHEN cancellation_date IS NOT NULL THEN 'solicitou_cancel' WHEN cancelled_flag = 1 THEN 'cancelado'
         ELSE 'ativo' END AS churn_status,
    CASE WHEN billed_day BETWEEN 1 AND 10 THEN 'inicio_mes' WHEN billed_day BETWEEN 11 AND 20 THEN 'meio_mes'
         WHEN billed_day BETWEEN 21 AND 31 THEN 'fim_mes' ELSE 'desconhecido' END AS due_day_band
FROM measured
