-- uses: detect_categoricals, source_cells, exact_column_cardinality
WITH categories AS (
    SELECT table_name, column_name, cell AS category FROM source_cells
    UNION SELECT table_name, column_name, 'UNKNOWN' FROM exact_column_cardinality WHERE non_null_rows < total_rows
)
SELECT
    column_name, category,
    row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
    'string' AS source_type, 'label' AS encoding_type
FROM categories
WHERE table_name = 'contracts' AND column_name IN (SELECT column_name FROM detect_categoricals WHERE is_categorical)
