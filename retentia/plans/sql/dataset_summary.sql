-- uses: view_rows
WITH grouped AS (
    SELECT
        unnest(['all', 'region', 'churn_status']) AS dimension,
        unnest(['all', region, churn_status]) AS category,
        contract_value, total_tickets
    FROM view_rows
)
SELECT
    dimension, category,
    count(*) AS contracts,
    count(*) / (SELECT count(*) FROM view_rows) * 100 AS share_pct,
    avg(contract_value) AS value_mean,
    quantile_cont(contract_value, 0.5) AS value_median,
    min(contract_value) AS value_min,
    max(contract_value) AS value_max,
    avg(total_tickets) AS mean_tickets,
    count(*) FILTER (total_tickets > 0) AS with_ticket,
    with_ticket / count(*) * 100 AS with_ticket_pct
FROM grouped
GROUP BY dimension, category
