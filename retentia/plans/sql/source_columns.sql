-- uses: table_columns
SELECT * FROM table_columns WHERE table_name != 'invoices'
