-- uses: scored_requests
SELECT * EXCLUDE (row_values) FROM scored_requests
