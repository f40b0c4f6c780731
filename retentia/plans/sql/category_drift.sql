-- uses: parsed_requests, model_rows
WITH cells AS (
    SELECT true AS in_base, unnest(range(1, 11)) AS place, unnest([
        value_band, tenure_band, region, speed_band, support_profile, churn_status, client_type, due_day_band,
        product_type, product_channel
    ]) AS category
    FROM model_rows
    UNION ALL
    SELECT false, unnest(range(1, 11)), unnest(row_values)
    FROM (SELECT DISTINCT request_id, row_values FROM parsed_requests)
),
counted AS (
    SELECT
        place,
        count(*) FILTER (in_base) AS held,
        count(*) FILTER (NOT in_base) AS sent,
        held / nullif(sum(held) OVER (PARTITION BY place), 0) AS base_share,
        sent / nullif(sum(sent) OVER (PARTITION BY place), 0) AS request_share
    FROM cells
    WHERE category IS NOT NULL
    GROUP BY place, category
)
SELECT
    feature,
    coalesce(sum(held), 0)::BIGINT AS base_rows,
    coalesce(sum(sent), 0)::BIGINT AS requests,
    sum(abs(base_share - request_share)) / 2 AS distance,
    distance > 0.1 AS drift,
    CASE WHEN distance IS NOT NULL THEN sum(if(held > 0, sent, 0)) / requests * 100 END AS coverage_pct,
    coverage_pct >= 95 AS is_covered
FROM feature_names LEFT JOIN counted USING (place)
GROUP BY feature
