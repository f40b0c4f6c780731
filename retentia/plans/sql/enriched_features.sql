-- uses: enriched_rows
SELECT
    contract_id, age, region, billing_method, mesh_1, mesh_2, mesh_3, club, video_a, video_b, insurance, loyal,
    speed_number, credit_score, income, total_tickets, negative_tickets, contract_value
FROM enriched_rows
WHERE age BETWEEN 15 AND 100 AND contract_value > 0
