-- uses: exact_column_cardinality
SELECT column_name, total_rows, distinct_values,
    distinct_values < 20 OR 10 * distinct_values < total_rows AS is_categorical
FROM exact_column_cardinality
WHERE table_name = 'contracts'
