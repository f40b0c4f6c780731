-- uses: source_columns, source_cells
SELECT table_name, column_name, total_rows, count(cell) AS non_null_rows, count(DISTINCT cell) AS distinct_values
FROM source_columns
LEFT JOIN source_cells USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY table_name, column_name, total_rows
