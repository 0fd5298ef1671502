-- uses: raw_known, history_known
SELECT 'raw_sales' AS source_table, * FROM raw_known
UNION ALL BY NAME
SELECT 'sales_history' AS source_table, * FROM history_known
