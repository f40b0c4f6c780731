-- The latest state of every invoice on which a contract owed money before the report date.
SELECT * FROM (
    SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_update DESC) = 1
)
WHERE contract_id IS NOT NULL AND amount_cents > 0 AND due_date < DATE '2025-09-22'
