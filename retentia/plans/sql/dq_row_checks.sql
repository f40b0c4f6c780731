WITH cleaned AS (
    SELECT * REPLACE (nullif(contract_value, 'NaN') AS contract_value,
        nullif(contract_amount, 'NaN') AS contract_amount)
    FROM contracts
),
records AS (
    SELECT 'contracts' AS table_name, list_value(*COLUMNS(*)) AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned)
    UNION ALL SELECT 'tickets', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNION ALL SELECT 'cancellations', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM cancellations)
    UNION ALL SELECT 'customer_extract', list_value(*COLUMNS(*)) FROM customer_extract
),
kinds (table_name, text_columns, numeric_columns, time_columns) AS (
    VALUES ('contracts', 25, 3, 9), ('tickets', 9, 0, 3), ('cancellations', 16, 0, 7), ('customer_extract', 5, 0, 0)
)
SELECT
    table_name,
    count(fields) AS total_rows,
    count(fields) - count(DISTINCT fields) AS duplicate_rows,
    count(*) FILTER (list_count(fields) = 0) AS empty_rows,
    text_columns, numeric_columns, time_columns
FROM kinds
LEFT JOIN records USING (table_name)
GROUP BY table_name, text_columns, numeric_columns, time_columns
