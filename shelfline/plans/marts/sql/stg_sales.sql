-- uses: clean_sales
-- Casting through text rounds a number as it is written.
SELECT
    item_identifier AS item_id,
    outlet_identifier AS outlet_id,
    item_type AS item_category,
    item_fat_content AS fat_content,
    try_cast(item_weight::VARCHAR AS DECIMAL(12, 3)) AS item_weight_kg,
    try_cast(item_visibility::VARCHAR AS DECIMAL(12, 4)) AS item_shelf_fraction,
    try_cast(item_mrp::VARCHAR AS DECIMAL(12, 2)) AS item_mrp,
    outlet_type,
    outlet_size,
    outlet_location_type AS outlet_tier,
    outlet_establishment_year AS outlet_year_opened,
    try_cast(2024::BIGINT - outlet_establishment_year AS INTEGER) AS outlet_age_years
FROM clean_sales
