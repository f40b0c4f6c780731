-- uses: dq_rule_checks
WITH counted AS (
    SELECT
        column_name, missing_pct,
        unnest(['missing', 'duplicates', 'not_numeric', 'below_min', 'above_max']) AS issue,
        unnest([missing_count, duplicates, not_numeric, below_min, above_max]) AS affected_rows
    FROM dq_rule_checks
)
SELECT
    column_name, issue,
    CASE WHEN issue = 'duplicates' OR issue = 'missing' AND missing_pct > 10 THEN 'critical'
        ELSE 'warning' END AS severity,
    affected_rows
FROM counted
WHERE affected_rows > 0 AND NOT (issue = 'missing' AND column_name = 'faturas_atraso_12m')
