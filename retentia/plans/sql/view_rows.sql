-- uses: extract_rows, ticket_rollup, cancellation_rollup
-- The contract view, still with contract_row.
SELECT
    c.* EXCLUDE (tenure_months, speed_number, region, value_band, tenure_band, speed_band, due_day_band),
    coalesce(t.total_tickets, 0) AS total_tickets,
    coalesce(t.negative_tickets, 0) AS negative_tickets,
    coalesce(t.resolved_tickets, 0) AS resolved_tickets,
    t.opened_tickets,
    coalesce(t.mean_resolution_days, 0) AS mean_resolution_days,
    coalesce(t.resolution_rate, 0) AS resolution_rate,
    coalesce(t.negative_rate, 0) AS negative_rate,
    coalesce(t.support_profile, 'sem_atendimento') AS support_profile,
    coalesce(x.is_cancelled, false) AS is_cancelled,
    coalesce(x.is_requested, false) AS is_requested,
    x.request_reason, x.request_channel, x.request_status, x.first_request_date, x.first_cancellation_date,
    coalesce(x.churn_status, 'ativo') AS churn_status,
    tenure_months, speed_number, region, value_band, tenure_band, speed_band, due_day_band
FROM extract_rows c
LEFT JOIN ticket_rollup t ON t.contract_id = c.contract_id
LEFT JOIN cancellation_rollup x ON x.contract_id = c.contract_id
