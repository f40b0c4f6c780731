SELECT opening_date::DATE AS opening_day, dimension, coalesce(cell, 'MISSING') AS category, count(*) AS tickets
FROM tickets UNPIVOT INCLUDE NULLS (cell FOR dimension IN (ticket_type, origin, status))
WHERE opening_date IS NOT NULL
GROUP BY opening_day, dimension, category
