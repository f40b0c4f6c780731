-- uses: model_rows
SELECT
    feature, category,
    count(*) AS contracts,
    count(*) FILTER (churn_status != 'ativo') AS churned,
    churned / count(*) * 100 AS churn_pct,
    sum(total_tickets)::BIGINT AS tickets
FROM model_rows
UNPIVOT (category FOR feature IN (
    value_band, tenure_band, region, speed_band, support_profile, client_type, due_day_band, product_type,
    product_channel
))
GROUP BY feature, category
