WITH passed AS (
    SELECT CASE
        WHEN coalesce(round((DATE '2025-09-22' - birth_date) / 365.25e0), 35) NOT BETWEEN 15 AND 100 THEN 0
        WHEN contract_value IS NULL OR isnan(contract_value) OR contract_value <= 0 THEN 1
        WHEN contract_id IS NULL THEN 2 ELSE 3 END AS steps
    FROM contracts
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM passed WHERE steps >= step_number) AS rows_kept,
        (SELECT count(*) FROM passed WHERE steps = step_number - 1) AS rows_removed
    FROM (VALUES (0, 'input'), (1, 'age'), (2, 'value'), (3, 'key')) AS named (step_number, step_name)
)
SELECT *, rows_kept / nullif(max(rows_kept) OVER (), 0) * 100 AS kept_pct FROM counted
