"""Sources and sinks for tables, models and reports."""
