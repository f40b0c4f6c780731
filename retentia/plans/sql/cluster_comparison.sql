-- uses: cluster_profile
SELECT
    cluster_id,
    coalesce(persona, 'Cluster ' || cluster_id) AS persona,
    coalesce(risk, 'N/A') AS risk,
    contracts,
    printf('%.1f%%', round_even(share_pct * 10, 0) / 10) AS share_text,
    printf('R$ %.2f', round_even(value_mean * 100, 0) / 100) AS value_text,
    printf('%.1f', round_even(tenure_mean * 10, 0) / 10) AS tenure_text,
    printf('%.1f%%', round_even(churn_pct * 10, 0) / 10) AS churn_text,
    printf('%.1f', round_even(tickets_mean * 10, 0) / 10) AS tickets_text,
    main_region
FROM cluster_profile
LEFT JOIN personas USING (cluster_id)
