-- uses: latest_changes, fact_sales, dim_product, dim_outlet, category_fills
WITH changes AS (
    SELECT item_id, outlet_id, price_tier, change_id, change_type,
        try_cast(c.item_mrp::VARCHAR AS DECIMAL(12, 2)) AS item_mrp,
        try_cast(IF(item_visibility = 0, mean_visibility, item_visibility)::VARCHAR AS DECIMAL(12, 4))
            AS item_shelf_fraction
    FROM latest_changes c
    JOIN dim_product ON item_id = item_identifier
    JOIN dim_outlet ON outlet_id = outlet_identifier
    LEFT JOIN category_fills f ON f.source_table = 'raw_sales' AND f.item_type = c.item_type
)
SELECT item_id, outlet_id, price_tier, item_mrp, item_shelf_fraction, weighted_revenue_potential, NULL AS change_id
FROM fact_sales ANTI JOIN changes USING (item_id, outlet_id)
UNION ALL
SELECT item_id, outlet_id, price_tier, item_mrp, item_shelf_fraction,
    try_cast(round(item_mrp::DECIMAL(24, 2) * item_shelf_fraction, 4) AS DECIMAL(20, 4)), change_id
FROM changes
WHERE change_type <> 'delete'
