-- uses: scored_requests
WITH ballots AS (
    SELECT cluster_id, unnest(range(1, 11)) AS place, unnest(row_values) AS category
    FROM (SELECT DISTINCT request_id, cluster_id, row_values FROM scored_requests WHERE is_valid)
),
counted AS (SELECT cluster_id, place, category, count(*) AS n FROM ballots WHERE category IS NOT NULL GROUP BY ALL),
in_force AS (
    SELECT cluster_id, unnest(range(1, 11)) AS place, unnest(mode_values) AS stored_value
    FROM stored_modes WHERE is_latest
)
SELECT
    cluster_id, feature, stored_value,
    coalesce(first(category ORDER BY n DESC, category), stored_value) AS proposed_value,
    coalesce(max(n), 0) AS votes,
    coalesce(sum(n), 0)::BIGINT AS total_votes,
    proposed_value != stored_value AS changed
FROM in_force JOIN feature_names USING (place) LEFT JOIN counted USING (cluster_id, place)
GROUP BY cluster_id, feature, stored_value
