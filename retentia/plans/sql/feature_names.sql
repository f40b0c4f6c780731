-- The segment features and their places in a mode.
SELECT
    unnest(range(1, 11)) AS place,
    unnest([
        'value_band', 'tenure_band', 'region', 'speed_band', 'support_profile', 'churn_status', 'client_type',
        'due_day_band', 'product_type', 'product_channel'
    ]) AS feature
