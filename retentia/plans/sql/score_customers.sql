-- uses: scored_rows
WITH lists AS (
    SELECT list_name, list(entry) FILTER (kind = 'contract') AS ids, list(entry) FILTER (kind = 'document') AS docs
    FROM key_lists
    GROUP BY list_name
)
SELECT list_name, contract_id, customer_name, contract_value, cluster_id, persona, risk, recommended_action
FROM scored_rows
JOIN lists ON (ids IS NULL OR list_contains(ids, contract_id)) AND (docs IS NULL OR list_contains(docs, customer_doc))
