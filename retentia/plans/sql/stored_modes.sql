-- Each stored mode as a list of values.
SELECT
    model_version, cluster_id,
    model_version = max(model_version) OVER () AS is_latest,
    [
        value_band, tenure_band, region, speed_band, support_profile, churn_status, client_type, due_day_band,
        product_type, product_channel
    ] AS mode_values
FROM segment_modes
