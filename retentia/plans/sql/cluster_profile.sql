-- uses: scored_rows
SELECT
    cluster_id,
    count(*) AS contracts,
    count(*) / sum(count(*)) OVER () * 100 AS share_pct,
    avg(contract_value) AS value_mean,
    quantile_cont(contract_value, 0.5) AS value_median,
    avg(tenure_months) AS tenure_mean,
    count(*) FILTER (churn_status != 'ativo') / count(*) * 100 AS churn_pct,
    avg(total_tickets) AS tickets_mean,
    if(count(*) FILTER (region = 'curitiba') >= count(*) FILTER (region = 'interior'), 'curitiba', 'interior')
        AS main_region,
    avg(speed_number) AS speed_mean,
    CASE WHEN value_mean IS NOT NULL
         THEN least(900, greatest(300, 800 - 4 * churn_pct - 20 * tickets_mean + 2 * value_mean)) END AS score,
    CASE WHEN score > 700 THEN 'Alto' WHEN score > 500 THEN 'Médio' WHEN score <= 500 THEN 'Baixo' END AS score_quality
FROM scored_rows
GROUP BY cluster_id
