-- uses: scored_rows
WITH entries AS (
    SELECT 'cluster' AS dimension, cluster_id::VARCHAR AS category, persona FROM scored_rows
    UNION ALL SELECT 'risk', risk, NULL FROM scored_rows
)
SELECT dimension, category, persona, count(*) AS contracts,
    count(*) / (SELECT count(*) FROM scored_rows) * 100 AS share_pct
FROM entries
GROUP BY dimension, category, persona
