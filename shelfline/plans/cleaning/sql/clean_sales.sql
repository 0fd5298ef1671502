-- uses: both_cleaned
SELECT * EXCLUDE (source_table, item_outlet_sales) FROM both_cleaned WHERE source_table = 'raw_sales'
