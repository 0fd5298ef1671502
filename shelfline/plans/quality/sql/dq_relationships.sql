WITH children AS (
    SELECT 'sales_history' AS child_table, item_identifier, outlet_identifier FROM sales_history
    UNION ALL SELECT 'listing_changes', item_identifier, outlet_identifier FROM listing_changes
), parents AS (
    SELECT * FROM (SELECT item_identifier, outlet_identifier FROM raw_sales)
    UNPIVOT (orphan_id FOR column_name IN (item_identifier, outlet_identifier))
)
SELECT child_table, column_name, orphan_id, count(*) AS row_count
FROM (SELECT * FROM children UNPIVOT (orphan_id FOR column_name IN (item_identifier, outlet_identifier)))
ANTI JOIN parents USING (column_name, orphan_id)
GROUP BY ALL
