WITH cells AS (
    SELECT
        contract_id,
        coalesce(creation_date < TIMESTAMP '2024-09-22', false) AS older,
        unnest(['city', 'neighborhood', 'current_promotion']) AS column_name,
        unnest([city, neighborhood, current_promotion]) AS category
    FROM contracts
    WHERE contract_id IS NOT NULL
),
by_label AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, coalesce(category, 'UNKNOWN') AS category FROM cells WHERE older)
),
by_value AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, category FROM cells WHERE older AND category IS NOT NULL)
)
SELECT
    c.contract_id, c.column_name, c.category,
    coalesce(l.code, u.code, -1) AS label_code,
    coalesce(l.code, -1) AS ordinal_code,
    coalesce(v.code, -1) AS natural_code
FROM cells c
LEFT JOIN by_label l ON l.column_name = c.column_name AND l.category = coalesce(c.category, 'UNKNOWN')
LEFT JOIN by_label u ON u.column_name = c.column_name AND u.category = 'UNKNOWN'
LEFT JOIN by_value v ON v.column_name = c.column_name AND v.category = c.category
WHERE NOT older
