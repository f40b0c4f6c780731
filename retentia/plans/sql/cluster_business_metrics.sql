-- uses: scored_rows
WITH figures AS (
    SELECT
        cluster_id,
        avg(contract_value) AS value_mean,
        quantile_cont(contract_value, 0.5) AS value_median,
        stddev_samp(contract_value) AS value_std,
        count(*) FILTER (churn_status != 'ativo') / count(*) * 100 AS churn_pct,
        avg(total_tickets) AS tickets_mean,
        avg(negative_tickets) AS negative_mean,
        avg(resolved_tickets) AS resolved_mean
    FROM scored_rows
    GROUP BY cluster_id
)
SELECT cluster_id, round_even(COLUMNS(* EXCLUDE (cluster_id)) * 100, 0) / 100 FROM figures
