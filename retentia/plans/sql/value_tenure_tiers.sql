-- uses: usable_contracts
SELECT
    CASE WHEN contract_value > 1000 THEN 'premium' WHEN contract_value > 300 THEN 'alto_valor'
         WHEN contract_value > 100 THEN 'medio_valor' WHEN contract_value >= 0 THEN 'baixo_valor'
         ELSE 'MISSING' END AS value_tier,
    CASE WHEN tenure_days / 30 > 60 THEN 'longo_prazo' WHEN tenure_days / 30 > 24 THEN 'veterano'
         WHEN tenure_days / 30 > 6 THEN 'estabelecido' WHEN tenure_days >= 0 THEN 'novo'
         ELSE 'MISSING' END AS tenure_tier,
    count(*) AS contracts,
    count(*) / sum(count(*)) OVER () * 100 AS share_pct,
    sum(contract_value) FILTER (contract_value >= 0) AS monthly_value
FROM usable_contracts
GROUP BY value_tier, tenure_tier
