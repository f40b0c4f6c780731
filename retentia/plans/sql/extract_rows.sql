-- uses: usable_contracts
-- Every usable contract row with the features of the extract rules.
WITH measured AS (
    SELECT
        * REPLACE (coalesce(client_type, 'indefinido') AS client_type),
        round_even(coalesce(tenure_days / 30.44e0, 0) * 10, 0) / 10 AS tenure_months,
        coalesce(try_cast(regexp_extract(speed, '[0-9]+') AS DOUBLE), 0) AS speed_number
    FROM usable_contracts
)
SELECT
    * EXCLUDE (tenure_days),
    CASE WHEN regexp_full_match(city, '[\t-\r\x{85}\p{Z}]*(CURITIBA|Curitiba|curitiba)[\t-\r\x{85}\p{Z}]*')
         THEN 'curitiba' ELSE 'interior' END AS region,
    CASE WHEN contract_value > 155 THEN 'muito_alto' WHEN contract_value > 135 THEN 'alto'
         WHEN contract_value > 120 THEN 'medio' WHEN contract_value > 105 THEN 'baixo'
         WHEN contract_value > 0 THEN 'muito_baixo' ELSE 'nan' END AS value_band,
    CASE WHEN tenure_months > 73 THEN 'muito_antigo' WHEN tenure_months > 38 THEN 'antigo'
         WHEN tenure_months > 21 THEN 'medio' WHEN tenure_months > 10 THEN 'novo'
         WHEN tenure_months > 0 THEN 'muito_novo' ELSE 'nan' END AS tenure_band,
    CASE WHEN speed_number > 700 THEN 'ultra' WHEN speed_number > 500 THEN 'muito_alta'
         WHEN speed_number > 300 THEN 'alta' WHEN speed_number > 100 THEN 'media'
         WHEN speed_number > 0 THEN 'baixa' ELSE 'nan' END AS speed_band,
    CASE WHEN due_day BETWEEN 1 AND 10 THEN 'inicio_mes' WHEN coalesce(due_day, 15) BETWEEN 11 AND 20 THEN 'meio_mes'
         WHEN due_day BETWEEN 21 AND 31 THEN 'fim_mes' ELSE 'nan' END AS due_day_band
FROM measured
