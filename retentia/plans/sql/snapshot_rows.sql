-- uses: model_rows
-- Every contract row on the first of each month after its creation, with the features it had then.
WITH dated AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH)) AS moment
    FROM model_rows
),
measured AS (
    SELECT
        *,
        floor((epoch_us(moment) - epoch_us(creation_date)) / 86400e6) / 30 AS tenure,
        (SELECT count(*) FROM tickets t WHERE t.contract_id = d.contract_id AND opening_date < moment) AS opened,
        (
            SELECT count(*) FROM tickets t
            WHERE t.contract_id = d.contract_id AND opening_date < moment
                AND regexp_matches(ticket_type, 'reclamacao|problema')
        ) AS negative,
        EXISTS (
            SELECT 1 FROM cancellations x WHERE x.contract_id = d.contract_id AND contract_cancellation_date < moment
        ) AS ended
    FROM dated d
    WHERE creation_date < moment
)
SELECT
    contract_row,
    moment::DATE AS snapshot_date,
    contract_id, value_band,
    CASE WHEN tenure > 73 THEN 'muito_antigo' WHEN tenure > 38 THEN 'antigo' WHEN tenure > 21 THEN 'medio'
         WHEN tenure > 10 THEN 'novo' WHEN tenure > 0 THEN 'muito_novo' ELSE 'desconhecido' END AS tenure_band,
    region, speed_band,
    CASE WHEN opened = 0 THEN 'sem_atendimento' WHEN negative > 2 THEN 'problematico' ELSE 'com_atendimento' END
        AS support_profile,
    CASE WHEN cancellation_date < moment THEN 'solicitou_cancel' WHEN ended THEN 'cancelado' ELSE 'ativo' END
        AS churn_status,
    client_type, due_day_band, product_type, product_channel
FROM measured
