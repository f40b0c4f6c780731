WITH gaps AS (
    SELECT *, epoch_us(opening_date) - lag(epoch_us(opening_date)) OVER (PARTITION BY contract_id ORDER BY opening_date)
        AS gap
    FROM (
        SELECT DISTINCT contract_id, opening_date FROM tickets
        WHERE opening_date >= TIMESTAMP '2024-09-22' AND opening_date < TIMESTAMP '2025-09-22'
    )
)
SELECT
    contract_id,
    count(opening_date) AS contacts,
    count(DISTINCT date_trunc('month', opening_date)) AS active_months,
    min(gap) / 3600e6 AS shortest_gap_hours,
    CASE WHEN contacts > 6 THEN 'intensivo' WHEN contacts > 2 THEN 'frequente' WHEN contacts > 0 THEN 'eventual'
         ELSE 'sem_contato' END AS contact_pattern
FROM (SELECT DISTINCT contract_id FROM contracts WHERE contract_id IS NOT NULL)
LEFT JOIN gaps USING (contract_id)
GROUP BY contract_id
