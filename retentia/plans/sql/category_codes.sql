SELECT
    contract_id,
    if(due_day IS NULL, 0, dense_rank() OVER (ORDER BY due_day NULLS LAST)) - 1 AS due_day_code,
    if(birth_date IS NULL, 0, dense_rank() OVER (ORDER BY birth_date NULLS LAST)) - 1 AS birth_date_code,
    if(city IS NULL, 0, dense_rank() OVER (ORDER BY city NULLS LAST)) - 1 AS city_code,
    if(speed IS NULL, 0, dense_rank() OVER (ORDER BY speed NULLS LAST)) - 1 AS speed_code,
    if(account IS NULL, 0, dense_rank() OVER (ORDER BY account NULLS LAST)) - 1 AS account_code
FROM contracts
WHERE contract_id IS NOT NULL
