WITH source_rows AS (
    SELECT 'contracts' AS name, contract_id, true AS wanted FROM contracts
    UNION ALL SELECT 'tickets', contract_id, coalesce(last_update >= TIMESTAMP '2024-09-22', false) FROM tickets
    UNION ALL SELECT 'cancellations', contract_id, true FROM cancellations
)
SELECT
    source_table,
    count(name) AS rows_read,
    count(name) - count(contract_id) AS null_key_rows,
    count(contract_id) FILTER (NOT wanted) AS old_rows,
    count(contract_id) FILTER (wanted) AS rows_written,
    column_count,
    count(DISTINCT contract_id) FILTER (wanted) AS distinct_contracts
FROM (VALUES ('contracts', 36), ('tickets', 12), ('cancellations', 23)) AS sources (source_table, column_count)
LEFT JOIN source_rows ON name = source_table
GROUP BY source_table, column_count
