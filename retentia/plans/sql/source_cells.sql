-- Every value of the three sources that is not null, as text.
SELECT 'contracts' AS table_name, *
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM contracts) ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'tickets', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tickets) ON COLUMNS(*))
UNION ALL
SELECT 'cancellations', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM cancellations) ON COLUMNS(*))
