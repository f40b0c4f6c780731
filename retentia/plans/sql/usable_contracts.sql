-- Contract rows with an id, with NaN as null. contract_row tells repeated rows apart.
SELECT
    row_number() OVER () AS contract_row,
    * REPLACE (
        CASE WHEN NOT isnan(contract_value) THEN contract_value END AS contract_value,
        CASE WHEN NOT isnan(contract_amount) THEN contract_amount END AS contract_amount
    ),
    floor((epoch_us(TIMESTAMP '2025-09-22') - epoch_us(creation_date)) / 86400e6) AS tenure_days
FROM contracts
WHERE contract_id IS NOT NULL
