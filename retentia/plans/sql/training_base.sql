-- uses: scoring_base
SELECT
    c.* EXCLUDE (cancelled_flag),
    x.cancellation_reason AS request_reason, x.request_channel, x.request_status,
    (x.contract_cancellation_date IS NOT NULL)::INTEGER AS cancelled_flag
FROM scoring_base c
LEFT JOIN cancellations x ON x.contract_id = c.contract_id
