-- uses: line_fields
-- The data lines with their typed values and, if they cannot be loaded, the reason.
WITH split AS (
    SELECT file_name, line_no, balanced,
        list_transform(texts, lambda f: IF(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None'), NULL, f)) AS fields
    FROM line_fields
    WHERE line_no > 1
), typed AS (
    SELECT *, list_transform(fields, lambda f: IF(
        regexp_full_match(f, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') AND isfinite(try_cast(f AS DOUBLE)),
        try_cast(f AS DOUBLE), NULL
    )) AS numbers
    FROM split
)
SELECT
    file_name, line_no,
    fields[1] AS item_identifier, numbers[2] AS item_weight, fields[3] AS item_fat_content,
    numbers[4] AS item_visibility, fields[5] AS item_type, numbers[6] AS item_mrp, fields[7] AS outlet_identifier,
    IF(regexp_full_match(fields[8], ' *[-+]?\d+ *'), try_cast(fields[8] AS INTEGER), NULL) AS outlet_establishment_year,
    fields[9] AS outlet_size, fields[10] AS outlet_location_type, fields[11] AS outlet_type,
    CASE
        WHEN NOT balanced THEN 'unbalanced quotes'
        WHEN len(fields) <> 11 THEN 'wrong field count'
        WHEN fields[2] IS NOT NULL AND item_weight IS NULL THEN 'bad number in item_weight'
        WHEN fields[4] IS NOT NULL AND item_visibility IS NULL THEN 'bad number in item_visibility'
        WHEN fields[6] IS NOT NULL AND item_mrp IS NULL THEN 'bad number in item_mrp'
        WHEN fields[8] IS NOT NULL AND outlet_establishment_year IS NULL THEN 'bad number in outlet_establishment_year'
    END AS reject_reason
FROM typed
