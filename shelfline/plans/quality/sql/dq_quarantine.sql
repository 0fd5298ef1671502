-- uses: both_cleaned
SELECT * EXCLUDE (source_table, item_outlet_sales), list_sort(list_filter([
    IF(item_identifier IS NULL, 'not_null:item_identifier', NULL),
    IF(item_weight IS NULL, 'not_null:item_weight', NULL),
    IF(item_fat_content IS NULL, 'not_null:item_fat_content', NULL),
    IF(item_visibility IS NULL, 'not_null:item_visibility', NULL),
    IF(item_type IS NULL, 'not_null:item_type', NULL),
    IF(item_mrp IS NULL, 'not_null:item_mrp', NULL),
    IF(outlet_identifier IS NULL, 'not_null:outlet_identifier', NULL),
    IF(outlet_establishment_year IS NULL, 'not_null:outlet_establishment_year', NULL),
    IF(outlet_size IS NULL, 'not_null:outlet_size', NULL),
    IF(outlet_location_type IS NULL, 'not_null:outlet_location_type', NULL),
    IF(outlet_type IS NULL, 'not_null:outlet_type', NULL),
    IF(item_fat_content NOT IN ('Low Fat', 'Regular'), 'accepted_values:item_fat_content', NULL),
    IF(NOT regexp_full_match(outlet_type, 'Grocery Store|Supermarket Type[123]'), 'accepted_values:outlet_type', NULL),
    IF(NOT regexp_full_match(outlet_location_type, 'Tier [123]'), 'accepted_values:outlet_location_type', NULL)
], lambda test: test IS NOT NULL)) AS failed_tests
FROM both_cleaned
WHERE source_table = 'sales_history' AND len(failed_tests) > 0
