SELECT * FROM (
    SELECT 'raw_sales' AS source_table, * FROM raw_sales
    UNION ALL BY NAME SELECT 'sales_history' AS source_table, * FROM sales_history
)
WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
