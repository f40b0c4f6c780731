-- uses: cluster_profile
SELECT cluster_id, contracts, share_pct FROM cluster_profile
