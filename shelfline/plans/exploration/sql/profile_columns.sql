-- uses: raw_without_gaps
SELECT
    column_name,
    list_position([
        'item_identifier', 'item_weight', 'item_fat_content', 'item_visibility', 'item_type', 'item_mrp',
        'outlet_identifier', 'outlet_establishment_year', 'outlet_size', 'outlet_location_type', 'outlet_type'
    ], column_name)::INTEGER AS ordinal,
    CASE WHEN ordinal IN (2, 4, 6) THEN 'float' WHEN ordinal = 8 THEN 'integer' ELSE 'text' END AS kind,
    (SELECT count(*) FROM raw_sales) AS row_count,
    filled_count
FROM (SELECT count(COLUMNS(*)) FROM raw_without_gaps) UNPIVOT (filled_count FOR column_name IN (COLUMNS(*)))
