WITH spellings AS (
    SELECT column_name, variant, count(*) AS row_count,
        translate(trim(variant, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM raw_sales UNPIVOT (variant FOR column_name IN (
        item_identifier, item_fat_content, item_type, outlet_identifier, outlet_size, outlet_location_type, outlet_type
    ))
    GROUP BY column_name, variant
)
SELECT column_name, variant, row_count,
    first_value(variant) OVER usual_first AS usual_spelling, first_value(row_count) OVER usual_first AS usual_rows
FROM spellings
WINDOW usual_first AS (PARTITION BY column_name, folded ORDER BY row_count DESC, variant)
QUALIFY variant <> usual_spelling
