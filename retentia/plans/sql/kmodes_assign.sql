-- uses: assignments
SELECT contract_id, model_version, cluster_id, distance FROM assignments
