-- uses: enriched_rows
SELECT contract_id, contract_value, value_median, value_p70, loyal, billing_method FROM enriched_rows
