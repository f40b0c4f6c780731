WITH outcomes AS (
    SELECT
        contract_id,
        cancellation_date IS NOT NULL OR EXISTS (
            SELECT 1 FROM cancellations x
            WHERE x.contract_id = c.contract_id AND x.contract_cancellation_date IS NOT NULL
        ) AS churned,
        coalesce(COLUMNS('^(city|contract_type|business_sector|product_channel)$'), 'MISSING')
    FROM contracts c
    WHERE contract_id IS NOT NULL
),
cells AS (
    SELECT * FROM (SELECT row_number() OVER () AS contract_row, * FROM outcomes)
    UNPIVOT (category FOR column_name IN (city, contract_type, business_sector, product_channel))
),
rates AS (
    SELECT *, coalesce(
        avg(churned::INTEGER) OVER (
            PARTITION BY column_name, category ORDER BY contract_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ),
        avg(churned::INTEGER) OVER (
            PARTITION BY column_name ORDER BY contract_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        )
    ) AS rate
    FROM cells
)
SELECT
    contract_id, churned,
    max(rate) FILTER (column_name = 'city') AS city_rate,
    max(rate) FILTER (column_name = 'contract_type') AS contract_type_rate,
    max(rate) FILTER (column_name = 'business_sector') AS business_sector_rate,
    max(rate) FILTER (column_name = 'product_channel') AS product_channel_rate
FROM rates
GROUP BY contract_row, contract_id, churned
