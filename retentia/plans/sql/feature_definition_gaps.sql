-- uses: view_rows, model_rows
WITH compared AS (
    SELECT
        unnest(['value_band', 'tenure_band', 'region', 'speed_band', 'support_profile', 'churn_status', 'due_day_band'])
            AS feature,
        unnest([v.value_band, v.tenure_band, v.region, v.speed_band, v.support_profile, v.churn_status, v.due_day_band])
            AS in_view,
        unnest([m.value_band, m.tenure_band, m.region, m.speed_band, m.support_profile, m.churn_status, m.due_day_band])
            AS model_value
    FROM view_rows v JOIN model_rows m USING (contract_row)
)
SELECT
    feature,
    coalesce(nullif(in_view, 'nan'), 'desconhecido') AS extract_value,
    model_value,
    count(*) AS contracts,
    count(*) / (SELECT count(*) FROM view_rows) * 100 AS share_pct
FROM compared
WHERE extract_value != model_value
GROUP BY feature, extract_value, model_value
