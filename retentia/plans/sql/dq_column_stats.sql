-- uses: customer_cells
SELECT
    column_name,
    count(parsed) AS numeric_count,
    round_even(avg(parsed) * 100, 0) / 100 AS mean_value,
    round_even(quantile_cont(parsed, 0.5) * 100, 0) / 100 AS median_value,
    round_even(stddev_samp(parsed) * 100, 0) / 100 AS std_value,
    round_even(min(parsed) * 100, 0) / 100 AS min_value,
    round_even(max(parsed) * 100, 0) / 100 AS max_value
FROM (SELECT unnest(['idade', 'valor_mensalidade', 'tempo_base_meses', 'faturas_atraso_12m']) AS column_name)
LEFT JOIN customer_cells USING (column_name)
GROUP BY column_name
