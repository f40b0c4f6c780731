-- uses: scored_rows
SELECT
    cluster_id,
    count(*) FILTER (region = 'curitiba') / count(*) * 100 AS curitiba_pct,
    count(*) FILTER (region = 'interior') / count(*) * 100 AS interior_pct
FROM scored_rows
GROUP BY cluster_id
