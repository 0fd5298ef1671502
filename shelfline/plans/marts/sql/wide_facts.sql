-- uses: fact_sales, dim_product, dim_outlet
-- Facts with their dimension attributes. The whole cents and ten-thousandths allow exact rounded means.
SELECT
    item_id, outlet_id, item_category, f.price_tier, outlet_type, outlet_tier, outlet_size,
    f.item_mrp AS price, item_shelf_fraction AS shelf, weighted_revenue_potential AS potential,
    (f.item_mrp * 100)::HUGEINT AS price_units, (item_shelf_fraction * 10000)::HUGEINT AS shelf_units
FROM fact_sales f JOIN dim_product USING (item_id) JOIN dim_outlet USING (outlet_id)
