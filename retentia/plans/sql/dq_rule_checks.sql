-- uses: customer_cells
SELECT
    'cliente_id' AS column_name,
    count(*) - count(cliente_id) AS missing_count,
    coalesce(missing_count / nullif(count(*), 0) * 100, 0) AS missing_pct,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT cliente_id FROM customer_extract)) AS duplicates,
    NULL::BIGINT AS not_numeric, NULL::BIGINT AS below_min, NULL::BIGINT AS above_max
FROM customer_extract
UNION ALL
SELECT
    column_name,
    count(customer_row) - count(raw) AS missing_count,
    coalesce(missing_count / nullif(count(customer_row), 0) * 100, 0),
    NULL,
    count(raw) - count(parsed),
    count(*) FILTER (parsed < lowest),
    count(*) FILTER (parsed > highest)
FROM (SELECT unnest(['idade', 'valor_mensalidade', 'tempo_base_meses', 'faturas_atraso_12m']) AS column_name)
LEFT JOIN customer_cells USING (column_name)
GROUP BY column_name
