WITH kept AS (
    SELECT user_id, ts::DATE AS usage_day, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    QUALIFY usage_day > max(usage_day) OVER () - INTERVAL 6 MONTH
),
numbered AS (SELECT user_id, usage_day - min(usage_day) OVER () AS x, value FROM kept),
calendar AS (
    SELECT user_id, unnest(range((SELECT max(x) + 1 FROM numbered))) AS x FROM (SELECT DISTINCT user_id FROM kept)
),
daily AS (
    SELECT user_id, x, coalesce(sum(value), 0) AS y, abs(y - lag(y) OVER (PARTITION BY user_id ORDER BY x)) AS jump
    FROM calendar LEFT JOIN numbered USING (user_id, x)
    GROUP BY user_id, x
)
SELECT
    user_id,
    avg(y) AS mean_daily,
    CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
    max(jump) AS largest_jump,
    CASE WHEN abs(slope) * max(x) > 0.25 * abs(mean_daily) AND regr_r2(y, x) >= 0.1
             THEN if(slope > 0, 'crescente', 'decrescente')
         WHEN stddev_pop(y) > abs(mean_daily) THEN 'irregular' ELSE 'estável' END AS trend
FROM daily
GROUP BY user_id
