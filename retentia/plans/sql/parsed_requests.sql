-- uses: feature_names
-- Every delivered request with the string it holds for each feature. Of repeated names, DuckDB reads
-- the first, so this restates the job only for bodies without them.
WITH documents AS (
    SELECT
        row_number() OVER () AS request_row, request_id, received_at,
        CASE WHEN json_valid(body) THEN body END AS doc,
        (SELECT list('$.data.' || feature ORDER BY place) FROM feature_names) AS paths
    FROM score_requests
)
SELECT
    request_row, request_id, received_at,
    coalesce(json_type(doc, '$.data') = 'OBJECT', false) AS is_valid,
    [if(json_type(doc, p) = 'VARCHAR', json_extract_string(doc, p), NULL) FOR p IN paths] AS row_values
FROM documents
