-- uses: dq_issues, dq_row_checks
WITH figures AS (
    SELECT
        (SELECT sum(total_rows) FROM dq_row_checks WHERE table_name != 'customer_extract')::BIGINT AS source_rows,
        total_rows,
        (SELECT count(*) FROM dq_issues WHERE severity = 'critical') AS critical_issues,
        (SELECT count(*) FROM dq_issues WHERE severity = 'warning') AS warnings,
        duplicate_rows, empty_rows
    FROM dq_row_checks
    WHERE table_name = 'customer_extract'
)
SELECT
    *,
    greatest(0, round_even(10 * (
        100 - 15 * critical_issues - 3 * warnings
        - least(10, duplicate_rows / greatest(total_rows, 1) * 100)
        - least(5, empty_rows / greatest(total_rows, 1) * 100)
    ), 0) / 10) AS quality_score,
    CASE WHEN quality_score >= 90 THEN 'Excelente' WHEN quality_score >= 75 THEN 'Boa'
         WHEN quality_score >= 50 THEN 'Regular' ELSE 'Problemática' END AS grade,
    quality_score >= 75 AS ready
FROM figures
