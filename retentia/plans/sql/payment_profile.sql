-- uses: customer_cells
SELECT
    cliente_id AS customer_id,
    max(parsed) FILTER (column_name = 'faturas_atraso_12m' AND parsed BETWEEN 0 AND 12) AS late_invoices,
    CASE WHEN late_invoices > 5 THEN 'inadimplente' WHEN late_invoices > 2 THEN 'atraso_frequente'
         WHEN late_invoices > 0 THEN 'atraso_ocasional' WHEN late_invoices = 0 THEN 'pontual'
         ELSE 'MISSING' END AS payment_profile
FROM customer_cells
WHERE cliente_id IS NOT NULL
GROUP BY cliente_id
