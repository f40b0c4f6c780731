WITH slots AS (
    SELECT
        user_id,
        CASE WHEN isodow(ts) > 5 THEN 4 WHEN hour(ts) < 6 THEN 3 WHEN hour(ts) < 12 THEN 1 WHEN hour(ts) < 18 THEN 2
             ELSE 3 END AS slot
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    user_id,
    count(*) FILTER (slot = 1) AS morning_records,
    count(*) FILTER (slot = 2) AS afternoon_records,
    count(*) FILTER (slot = 3) AS night_records,
    count(*) FILTER (slot = 4) AS weekend_records,
    CASE greatest(morning_records, afternoon_records, night_records, weekend_records)
        WHEN morning_records THEN 'matutino' WHEN afternoon_records THEN 'vespertino' WHEN night_records THEN 'noturno'
        ELSE 'fim_semana' END AS usage_slot
FROM slots
GROUP BY user_id
