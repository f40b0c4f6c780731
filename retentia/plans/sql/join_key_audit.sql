WITH ids AS (
    SELECT 'contracts' AS table_name, contract_id FROM contracts
    UNION ALL SELECT 'tickets', contract_id FROM tickets
    UNION ALL SELECT 'cancellations', contract_id FROM cancellations
),
counted AS (
    SELECT
        table_name, contract_id, count(*) AS n,
        contract_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = ids.contract_id) AS orphan
    FROM ids
    GROUP BY table_name, contract_id
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (contract_id IS NULL), 0)::BIGINT AS null_key_rows,
    count(contract_id) AS distinct_keys,
    count(contract_id) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (orphan) AS orphan_keys,
    coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS orphan_rows,
    first(contract_id ORDER BY n DESC, contract_id) FILTER (contract_id IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (contract_id IS NOT NULL), 0) AS top_key_rows
FROM (SELECT unnest(['contracts', 'tickets', 'cancellations']) AS table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
