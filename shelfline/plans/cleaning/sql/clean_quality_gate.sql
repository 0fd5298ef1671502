-- uses: both_cleaned
WITH sources(source_table, source_rows) AS (
    SELECT 'raw_sales', count(*) FROM raw_sales UNION ALL SELECT 'sales_history', count(*) FROM sales_history
), counted AS (
    SELECT
        s.source_table,
        count(c.source_table) FILTER (coalesce(item_fat_content, '') NOT IN ('Low Fat', 'Regular'))
            + 2 - count(DISTINCT item_fat_content) FILTER (item_fat_content IN ('Low Fat', 'Regular')) AS fat_values,
        count(c.source_table) - count(item_weight) AS weight_filled,
        count(c.source_table) - count(outlet_size) AS size_filled,
        count(*) FILTER (item_visibility = 0) AS no_zero_visibility,
        abs(count(c.source_table) - source_rows) AS row_count
    FROM sources s LEFT JOIN both_cleaned c ON c.source_table = s.source_table
    GROUP BY s.source_table, source_rows
)
SELECT *, violations = 0 AS passed, max(violations) OVER (PARTITION BY source_table) = 0 AS publishable
FROM counted
UNPIVOT (violations FOR check_name IN (fat_values, weight_filled, size_filled, no_zero_visibility, row_count))
