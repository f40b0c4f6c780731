SELECT
    contract_id,
    count(*) AS total_tickets,
    count(*) FILTER (ticket_type LIKE '%reclamacao%' OR ticket_type LIKE '%problema%') AS negative_tickets,
    count(*) FILTER (status = 'Fechado') AS resolved_tickets,
    (count(opening_date) > 0)::INTEGER AS had_ticket
FROM tickets
WHERE contract_id IS NOT NULL
GROUP BY contract_id
