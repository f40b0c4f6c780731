-- The columns of the three sources and the invoices, with Spark's names for their types and the table's rows.
SELECT
    table_name, column_name,
    ordinal_position::INTEGER AS column_position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(data_type) END AS data_type,
    is_nullable = 'YES' AS is_nullable,
    total_rows
FROM information_schema.columns
JOIN (
    SELECT 'contracts' AS table_name, count(*) AS total_rows FROM contracts
    UNION ALL SELECT 'tickets', count(*) FROM tickets
    UNION ALL SELECT 'cancellations', count(*) FROM cancellations
    UNION ALL SELECT 'invoices', count(*) FROM invoices
) USING (table_name)
