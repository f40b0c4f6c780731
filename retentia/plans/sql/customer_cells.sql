-- One row per numeric field of the customer file, with its rule's limits and its number if it is one.
WITH numbered AS (SELECT row_number() OVER () AS customer_row, * FROM customer_extract),
cells AS (
    SELECT
        customer_row, cliente_id,
        unnest(['idade', 'valor_mensalidade', 'tempo_base_meses', 'faturas_atraso_12m']) AS column_name,
        unnest([idade, valor_mensalidade, tempo_base_meses, faturas_atraso_12m]) AS raw,
        unnest([18, 0, 0, 0]) AS lowest,
        unnest([100, 10000, 600, 12]) AS highest
    FROM numbered
)
SELECT
    *,
    CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(trim(raw) AS DOUBLE) END AS parsed
FROM cells
