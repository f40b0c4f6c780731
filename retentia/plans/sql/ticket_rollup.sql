WITH counted AS (
    SELECT
        contract_id,
        count(ticket_id) AS total_tickets,
        count(*) FILTER (
            regexp_matches(lower(ticket_type), 'reclamacao|reclamação|problema|erro|falha|defeito|ruim|insatisfacao')
        ) AS negative_tickets,
        count(*) FILTER (upper(status) IN ('FECHADO', 'RESOLVIDO', 'CONCLUIDO')) AS resolved_tickets,
        count(opening_date) AS opened_tickets,
        round_even(avg(floor((epoch_us(closing_date) - epoch_us(opening_date)) / 86400e6)) * 100, 0) / 100
            AS mean_resolution_days
    FROM tickets
    WHERE contract_id IS NOT NULL AND last_update >= TIMESTAMP '2024-09-22'
    GROUP BY contract_id
)
SELECT
    *,
    round_even(coalesce(resolved_tickets / nullif(total_tickets, 0), 0) * 100, 0) / 100 AS resolution_rate,
    round_even(coalesce(negative_tickets / nullif(total_tickets, 0), 0) * 100, 0) / 100 AS negative_rate,
    CASE WHEN total_tickets = 0 THEN 'sem_atendimento' WHEN negative_tickets > 2 THEN 'problematico'
         ELSE 'com_atendimento' END AS support_profile
FROM counted
