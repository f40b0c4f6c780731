-- uses: exact_column_cardinality, source_cells
WITH ranked AS (
    SELECT column_name, list(cell ORDER BY n DESC, cell) AS common
    FROM (SELECT column_name, cell, count(*) AS n FROM source_cells WHERE table_name = 'contracts' GROUP BY ALL)
    GROUP BY column_name
)
SELECT
    column_name, distinct_values,
    total_rows - non_null_rows AS null_count,
    null_count / greatest(total_rows, 1) * 100 AS null_pct,
    coalesce(common[1], 'N/A') AS most_common, common[2] AS second_common, common[3] AS third_common
FROM exact_column_cardinality
LEFT JOIN ranked USING (column_name)
WHERE table_name = 'contracts'
