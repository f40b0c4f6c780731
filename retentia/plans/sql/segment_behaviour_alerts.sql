-- uses: scored_rows, due_invoices
WITH observed (measure, contract_id, day, value) AS (
    SELECT 'daily_usage', contract_id, started_at::DATE, sum(megabytes)
    FROM (SELECT DISTINCT * FROM usage_records WHERE megabytes >= 0)
    GROUP BY ALL
    UNION ALL
    SELECT 'late_payment', contract_id, due_date, coalesce(payment_date > due_date, true)::INT FROM due_invoices
    UNION ALL
    SELECT 'negative_contact', contract_id, opening_date::DATE, coalesce(regexp_matches(
        lower(ticket_type), 'reclamacao|reclamação|problema|erro|falha|defeito|ruim|insatisfacao'
    ), false)::INT
    FROM tickets
),
periods AS (
    SELECT cluster_id, period_start, measure, count(*) AS observations, sum(value) AS total
    FROM observed
    JOIN (SELECT contract_id, min(cluster_id) AS cluster_id FROM scored_rows GROUP BY ALL) USING (contract_id)
    JOIN (SELECT DATE '2025-03-26' + 30 * n::INT AS period_start FROM range(6) t(n))
        ON day >= period_start AND day < period_start + 30
    GROUP BY ALL
),
means AS (
    SELECT cluster_id, period_start, measure, observations, total / observations AS mean_value, (
        SELECT sum(total) / sum(observations) FROM periods earlier
        WHERE (earlier.cluster_id, earlier.measure) = (own.cluster_id, own.measure)
            AND earlier.period_start < own.period_start
    ) AS baseline
    FROM periods own
)
SELECT
    *,
    mean_value / nullif(baseline, 0) - 1 AS relative_change,
    coalesce(round(abs(relative_change), 9) > 0.1, false) AS alert
FROM means
