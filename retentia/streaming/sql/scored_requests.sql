-- uses: parsed_requests, stored_modes
-- Every delivered request with its nearest mode under the latest model.
WITH measured AS (
    SELECT *, len([i FOR i IN range(1, 11) IF row_values[i] IS DISTINCT FROM mode_values[i]])::INTEGER AS mismatches
    FROM (SELECT *, unnest((SELECT list(m) FROM stored_modes m WHERE is_latest), max_depth := 2) FROM parsed_requests)
)
SELECT
    request_id, received_at, is_valid,
    if(is_valid, measured.cluster_id, NULL) AS cluster_id,
    if(is_valid, mismatches, NULL) AS distance,
    row_values
FROM measured
QUALIFY row_number() OVER (PARTITION BY request_row ORDER BY mismatches, measured.cluster_id) = 1
