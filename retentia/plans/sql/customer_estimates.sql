-- uses: enriched_rows
SELECT contract_id, age, credit_score, income FROM enriched_rows
