-- uses: raw_known
-- The catalogue with every form of a missing value as null.
SELECT * REPLACE (
    IF(regexp_full_match(item_identifier, ' *|NaN'), NULL, item_identifier) AS item_identifier,
    IF(regexp_full_match(item_fat_content, ' *|NaN'), NULL, item_fat_content) AS item_fat_content,
    IF(regexp_full_match(item_type, ' *|NaN'), NULL, item_type) AS item_type,
    IF(regexp_full_match(outlet_identifier, ' *|NaN'), NULL, outlet_identifier) AS outlet_identifier,
    IF(regexp_full_match(outlet_location_type, ' *|NaN'), NULL, outlet_location_type) AS outlet_location_type,
    IF(regexp_full_match(outlet_type, ' *|NaN'), NULL, outlet_type) AS outlet_type
)
FROM raw_known
