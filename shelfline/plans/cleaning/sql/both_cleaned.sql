-- uses: both_known, category_fills, format_fills
SELECT k.* REPLACE (
    coalesce(item_weight, median_weight) AS item_weight,
    CASE WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
         WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS item_fat_content,
    CASE WHEN item_visibility = 0 THEN mean_visibility ELSE item_visibility END AS item_visibility,
    coalesce(outlet_size, commonest_size, 'N/A') AS outlet_size
)
FROM both_known k
LEFT JOIN category_fills c ON c.source_table = k.source_table AND c.item_type = k.item_type
LEFT JOIN format_fills f ON f.source_table = k.source_table AND f.outlet_type = k.outlet_type
