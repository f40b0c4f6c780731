-- uses: table_columns
WITH expected AS (
    SELECT unnest(['contracts', 'tickets', 'cancellations', 'invoices']) AS table_name, 'contract_id' AS column_name
    UNION ALL SELECT 'tickets', unnest(['ticket_type', 'support_origin'])
    UNION ALL SELECT 'contracts', unnest([
        'contract_type', 'client_type', 'business_sector', 'city', 'product_type', 'product_channel',
        'cancellation_reason', 'churn_type'
    ])
),
listed AS (
    SELECT *, max(total_rows) OVER (PARTITION BY table_name) AS row_count
    FROM table_columns FULL JOIN expected USING (table_name, column_name)
)
SELECT
    table_name, column_name,
    CASE WHEN row_count IS NULL THEN 'missing_table' WHEN data_type IS NULL THEN 'missing_column'
        ELSE 'present' END AS finding,
    row_count, column_position, data_type, is_nullable
FROM listed
