-- uses: scored_rows
SELECT p.risk, count(*) AS contracts, count(*) / (SELECT count(*) FROM scored_rows) * 100 AS share_pct
FROM scored_rows JOIN personas p USING (cluster_id)
GROUP BY p.risk
