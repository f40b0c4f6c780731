-- uses: cluster_categories
WITH based AS (
    SELECT
        *,
        sum(contracts) OVER (PARTITION BY feature, category) AS in_base,
        sum(contracts) OVER (PARTITION BY feature) AS everyone
    FROM cluster_categories
)
SELECT
    cluster_id, feature, category, contracts,
    contracts / members * 100 AS share_pct,
    in_base / everyone * 100 AS base_pct,
    share_pct / base_pct AS lift,
    (row_number() OVER (
        PARTITION BY cluster_id ORDER BY contracts * everyone * everyone // in_base DESC, feature, category
    ))::INTEGER AS trait_rank
FROM based
