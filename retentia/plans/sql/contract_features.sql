-- uses: extract_rows
SELECT contract_id, tenure_months, speed_number, region, client_type, value_band, tenure_band, speed_band, due_day_band
FROM extract_rows
