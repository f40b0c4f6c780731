-- uses: assignments
WITH paired AS (
    SELECT a.model_version AS older_version, b.model_version AS newer_version, a.cluster_id AS x, b.cluster_id AS y
    FROM assignments a JOIN assignments b ON a.contract_row = b.contract_row AND a.model_version < b.model_version
),
partners AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY older_version, newer_version, x, y) - 1 AS in_both,
        count(*) OVER (PARTITION BY older_version, newer_version, x) - 1 AS in_older,
        count(*) OVER (PARTITION BY older_version, newer_version, y) - 1 AS in_newer
    FROM paired
),
sums AS (
    SELECT
        older_version, newer_version,
        count(*) AS contracts,
        count(*) FILTER (x = y) / count(*) * 100 AS consistency_pct,
        sum(in_both) / 2 AS i, sum(in_older) / 2 AS a, sum(in_newer) / 2 AS b,
        a * b / nullif(count(*) * (count(*) - 1) / 2, 0) AS e
    FROM partners
    GROUP BY older_version, newer_version
)
SELECT
    older_version, newer_version, contracts,
    coalesce((i - e) / nullif((a + b) / 2 - e, 0), 1) AS adjusted_rand,
    consistency_pct
FROM sums
