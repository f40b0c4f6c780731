-- uses: scored_requests, cluster_profile
WITH valid AS (SELECT DISTINCT request_id, received_at::DATE AS request_day, cluster_id
    FROM scored_requests WHERE is_valid),
grid AS (
    SELECT request_day, unnest((SELECT list(cluster_id) FROM stored_modes WHERE is_latest)) AS cluster_id
    FROM (SELECT DISTINCT request_day FROM valid)
),
shares AS (
    SELECT
        request_day, cluster_id,
        count(request_id) AS requests,
        requests / sum(requests) OVER (PARTITION BY request_day) AS request_share,
        coalesce(max(share_pct), 0) / 100 AS base_share
    FROM grid LEFT JOIN valid USING (request_day, cluster_id) LEFT JOIN cluster_profile USING (cluster_id)
    GROUP BY request_day, cluster_id
)
SELECT *, sum(abs(request_share - base_share)) OVER (PARTITION BY request_day) / 2 AS day_distance,
    day_distance > 0.1 AS alert
FROM shares
