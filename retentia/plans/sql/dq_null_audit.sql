-- uses: source_columns, source_cells
SELECT
    c.table_name, c.column_name,
    CASE WHEN data_type = 'string' THEN 'text' WHEN data_type IN ('int', 'double') THEN 'numeric'
        ELSE 'time' END AS column_kind,
    total_rows - count(cell) AS null_count,
    null_count / greatest(total_rows, 1) * 100 AS null_pct,
    avg(try_cast(cell AS DOUBLE)) FILTER (data_type IN ('int', 'double')) AS mean_value
FROM source_columns c
LEFT JOIN source_cells v
    ON v.table_name = c.table_name AND v.column_name = c.column_name AND NOT (data_type = 'double' AND cell LIKE '%nan')
GROUP BY c.table_name, c.column_name, data_type, total_rows
