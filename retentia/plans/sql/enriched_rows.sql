-- uses: view_rows
-- Every row of the contract view with all estimates.
WITH fees AS (
    SELECT
        *,
        quantile_cont(contract_value, 0.5) OVER () AS value_median,
        quantile_cont(contract_value, 0.7) OVER () AS value_p70,
        min(contract_value) OVER () AS value_min,
        max(contract_value) OVER () AS value_max
    FROM view_rows
)
SELECT
    *,
    coalesce(round((DATE '2025-09-22' - birth_date) / 365.25e0), 35)::BIGINT AS age,
    if(regexp_matches(lower(final_product), 'mesh|wifi|wi-fi|wireless'), 'Sim', 'Não') AS mesh_1,
    'Não' AS mesh_2,
    'Não' AS mesh_3,
    if(contract_value > 120, 'Sim', 'Não') AS club,
    if(contract_value > 140 OR regexp_matches(lower(final_product), 'hbo|premium|max'), 'Sim', 'Não') AS video_a,
    if(contract_value > 110 OR regexp_matches(lower(final_product), 'paramount|plus|streaming'), 'Sim', 'Não')
        AS video_b,
    if(contract_value > 130 AND tenure_months > 24, 'Sim', 'Não') AS insurance,
    if(tenure_months > 24 AND churn_status = 'ativo' AND negative_tickets <= 1 AND contract_value >= value_median,
        'Sim', 'Não') AS loyal,
    if(contract_value > value_p70 OR loyal = 'Sim' OR negative_tickets = 0 AND contract_value > value_median,
        'Débito Automático', 'Boleto') AS billing_method,
    round_even(least(950, greatest(300,
        650 + coalesce((contract_value - value_min) / nullif(value_max - value_min, 0) * 200, 0)
        + least(100, 2 * tenure_months) - 50 * negative_tickets
        - CASE churn_status WHEN 'solicitou_cancel' THEN 100 WHEN 'cancelado' THEN 200 ELSE 0 END
        + if(loyal = 'Sim', 50, 0)
    )), 0)::BIGINT AS credit_score,
    CASE WHEN contract_value IS NOT NULL THEN round_even(
        if(region = 'curitiba', 3.2e0, 2.1e0) * least(5, greatest(0.5, 1 + (contract_value - 100) / 1000)) * 10, 0
    ) / 10 END AS income
FROM fees
