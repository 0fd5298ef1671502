-- uses: history_known, sales_moments, sales_by_category, correlation_with_sales
WITH different AS (
    SELECT DISTINCT
        item_weight, item_visibility, item_mrp, outlet_establishment_year, outlet_size, item_outlet_sales,
        list_transform(
            [item_identifier, item_fat_content, item_type, outlet_identifier, outlet_location_type, outlet_type],
            lambda label: IF(regexp_full_match(label, ' *|NaN'), NULL, label)
        )
    FROM history_known
)
SELECT
    count(*) AS row_count,
    12 AS column_count,
    count(*) - (SELECT count(*) FROM different) AS duplicate_rows,
    (20000 * (count(*) - count(item_weight)) + count(*)) // nullif(2 * count(*), 0) / 100 AS weight_missing_pct,
    (20000 * (count(*) - count(outlet_size)) + count(*)) // nullif(2 * count(*), 0) / 100 AS size_missing_pct,
    count(DISTINCT item_fat_content) FILTER (NOT regexp_full_match(item_fat_content, ' *|NaN')) AS fat_labels,
    count(*) FILTER (item_visibility = 0) AS zero_visibility_rows,
    (SELECT sales_mean FROM sales_moments) AS sales_mean,
    (SELECT sales_median FROM sales_moments) AS sales_median,
    (SELECT sales_skewness FROM sales_moments) AS sales_skewness,
    (SELECT item_type FROM sales_by_category WHERE n_items > 0 ORDER BY total_sales DESC, item_type LIMIT 1)
        AS top_category,
    (SELECT correlation FROM correlation_with_sales WHERE column_name = 'item_mrp') AS price_sales_correlation
FROM history_known
