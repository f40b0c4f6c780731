-- uses: enriched_rows
SELECT contract_id, mesh_1, mesh_2, mesh_3, club, video_a, video_b, insurance FROM enriched_rows
