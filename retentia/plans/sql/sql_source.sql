SELECT
    date_trunc('month', opening_date)::DATE AS opening_month,
    count(*) AS tickets,
    count(DISTINCT contract_id) AS contracts
FROM tickets
WHERE opening_date >= TIMESTAMP '2024-09-22'
    AND contract_id IN (SELECT contract_id FROM contracts WHERE city = 'Serra d''Ouvel')
GROUP BY opening_month
