-- uses: customer_cells
SELECT
    cliente_id AS customer_id,
    coalesce(max(parsed) FILTER (column_name = 'idade'), 0) AS age,
    coalesce(max(parsed) FILTER (column_name = 'valor_mensalidade'), 0) AS monthly_fee,
    coalesce(max(parsed) FILTER (column_name = 'tempo_base_meses'), 0) AS tenure_months,
    coalesce(max(parsed) FILTER (column_name = 'faturas_atraso_12m'), 0) AS late_invoices,
    (count(*) - count(parsed))::INTEGER AS defaulted_fields
FROM customer_cells
GROUP BY customer_row, cliente_id
