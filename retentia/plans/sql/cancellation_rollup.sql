SELECT
    contract_id,
    count(contract_cancellation_date) > 0 AS is_cancelled,
    count(request_date) > 0 AS is_requested,
    first(x.cancellation_reason ORDER BY request_date NULLS LAST, x.cancellation_reason)
        FILTER (x.cancellation_reason IS NOT NULL) AS request_reason,
    first(x.request_channel ORDER BY request_date NULLS LAST, x.request_channel)
        FILTER (x.request_channel IS NOT NULL) AS request_channel,
    first(x.request_status ORDER BY request_date NULLS LAST, x.request_status)
        FILTER (x.request_status IS NOT NULL) AS request_status,
    min(request_date) AS first_request_date,
    min(contract_cancellation_date) AS first_cancellation_date,
    CASE WHEN is_cancelled THEN 'cancelado' WHEN is_requested THEN 'solicitou_cancel' ELSE 'ativo' END AS churn_status
FROM cancellations x
WHERE contract_id IS NOT NULL
GROUP BY contract_id
