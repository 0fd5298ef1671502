SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT outlet_identifier) AS outlet_count
FROM sales_history
UNPIVOT (bad_value FOR column_name IN (item_fat_content, outlet_type, outlet_location_type))
WHERE NOT list_contains(CASE column_name
    WHEN 'item_fat_content' THEN ['Low Fat', 'Regular', 'LF', 'low fat', 'reg']
    WHEN 'outlet_type' THEN ['Grocery Store', 'Supermarket Type1', 'Supermarket Type2', 'Supermarket Type3']
    ELSE ['Tier 1', 'Tier 2', 'Tier 3'] END, bad_value)
GROUP BY column_name, bad_value
