-- uses: category_dictionary
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS request, * FROM cancellations),
coded AS (
    SELECT
        request, contract_id, request_date, cells.column_name,
        fitted.column_name IS NOT NULL AS is_fitted,
        CASE WHEN is_fitted THEN coalesce(own.code, fallback.code, -1) END AS found_code,
        CASE WHEN is_fitted THEN coalesce(own.category, fallback.category) ELSE cell END AS decoded
    FROM numbered
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (contract_type, contract_status, cancellation_reason)) AS cells
    LEFT JOIN (SELECT DISTINCT column_name FROM category_dictionary) fitted ON fitted.column_name = cells.column_name
    LEFT JOIN category_dictionary own ON own.column_name = cells.column_name AND own.category = cell
    LEFT JOIN category_dictionary fallback ON fallback.column_name = cells.column_name AND fallback.category = 'UNKNOWN'
)
SELECT
    contract_id, request_date,
    max(found_code) FILTER (column_name = 'contract_type') AS contract_type_code,
    max(found_code) FILTER (column_name = 'contract_status') AS contract_status_code,
    max(found_code) FILTER (column_name = 'cancellation_reason') AS cancellation_reason_code,
    max(decoded) FILTER (column_name = 'contract_type') AS contract_type,
    max(decoded) FILTER (column_name = 'contract_status') AS contract_status,
    max(decoded) FILTER (column_name = 'cancellation_reason') AS cancellation_reason
FROM coded
GROUP BY request, contract_id, request_date
