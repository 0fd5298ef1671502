-- uses: stg_sales
SELECT
    md5(item_id) AS product_key, item_id, item_category, fat_content, item_weight_kg, item_mrp,
    IF(item_mrp < 70, 'Budget', IF(item_mrp < 140, 'Mid-Range', 'Premium')) AS price_tier
FROM stg_sales
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY item_mrp, item_category, fat_content, item_weight_kg) = 1
