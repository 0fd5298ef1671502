-- uses: stg_sales, dim_product, dim_outlet
SELECT
    md5(concat(item_id, '|', outlet_id)) AS fact_key, product_key, outlet_key, item_id, outlet_id, price_tier,
    outlet_type_rank, s.item_mrp, s.item_shelf_fraction, s.item_weight_kg,
    try_cast(round(s.item_mrp::DECIMAL(24, 2) * s.item_shelf_fraction, 4) AS DECIMAL(20, 4))
        AS weighted_revenue_potential
FROM stg_sales s JOIN dim_product USING (item_id) JOIN dim_outlet USING (outlet_id)
QUALIFY row_number() OVER (
    PARTITION BY item_id, outlet_id ORDER BY s.item_mrp, s.item_shelf_fraction, s.item_weight_kg
) = 1
