-- uses: category_fills, format_fills
SELECT c.* EXCLUDE (sent_at, change_type) REPLACE (
    IF(isfinite(item_weight), item_weight, median_weight) AS item_weight,
    CASE WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
         WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS item_fat_content,
    CASE WHEN item_visibility = 0 THEN mean_visibility WHEN isfinite(item_visibility) THEN item_visibility END
        AS item_visibility,
    IF(isfinite(item_mrp), item_mrp, NULL) AS item_mrp,
    IF(NOT regexp_full_match(outlet_size, ' *|NaN'), outlet_size, coalesce(commonest_size, 'N/A')) AS outlet_size
)
FROM (SELECT DISTINCT * FROM listing_changes WHERE change_type <> 'delete') c
LEFT JOIN category_fills k ON k.source_table = 'raw_sales' AND k.item_type = c.item_type
LEFT JOIN format_fills f ON f.source_table = 'raw_sales' AND f.outlet_type = c.outlet_type
