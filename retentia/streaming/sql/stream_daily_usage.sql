WITH kinds AS (
    SELECT
        user_id, ts::DATE AS usage_day, coalesce(event_type, 'MISSING') AS kind,
        count(*) AS n, sum(value) FILTER (isfinite(value)) AS amount
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, usage_day, kind
)
SELECT
    user_id, usage_day,
    sum(n)::BIGINT AS records,
    coalesce(sum(amount), 0) AS total_usage,
    first(kind ORDER BY n DESC, kind) AS main_type,
    CASE WHEN total_usage >= 200 THEN 'alto' WHEN total_usage >= 50 THEN 'médio' ELSE 'baixo' END AS usage_level
FROM kinds
GROUP BY user_id, usage_day
