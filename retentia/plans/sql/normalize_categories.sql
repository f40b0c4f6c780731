WITH cells AS (
    SELECT column_name, raw FROM (SELECT * FROM contracts WHERE contract_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        contract_type, client_type, business_sector, city, product_type, product_channel, cancellation_reason,
        churn_type
    ))
),
cleaned AS (
    SELECT *, nullif(trim(regexp_replace(lower(strip_accents(raw)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean
    FROM cells
),
kept AS (
    SELECT column_name, clean, clean AS category FROM cleaned
    WHERE clean IS NOT NULL
    GROUP BY column_name, clean
    HAVING count(*) >= 50
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, clean) <= 20
)
SELECT
    column_name,
    if(clean IS NULL, 'MISSING', coalesce(kept.category, 'outros')) AS category,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100 AS share_pct,
    count(DISTINCT raw) AS spellings
FROM cleaned LEFT JOIN kept USING (column_name, clean)
GROUP BY 1, 2
