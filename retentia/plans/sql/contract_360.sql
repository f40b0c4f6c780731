-- uses: view_rows
SELECT * EXCLUDE (contract_row, original_installation_date) FROM view_rows
