-- uses: snapshot_rows
SELECT * EXCLUDE (contract_row) FROM snapshot_rows
