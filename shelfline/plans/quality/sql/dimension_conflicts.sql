-- uses: raw_known
WITH items AS (
    SELECT
        item_identifier AS entity_id,
        item_type,
        CASE WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
             WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS item_fat_content,
        CASE WHEN price < 70 THEN 'Budget' WHEN price < 140 THEN 'Mid-Range' WHEN price >= 140 THEN 'Premium' END
            AS price_tier
    FROM (SELECT *, try_cast(item_mrp::VARCHAR AS DECIMAL(38, 2)) AS price FROM raw_known)
), outlets AS (
    SELECT outlet_identifier AS entity_id, outlet_type, outlet_location_type, outlet_size,
        outlet_establishment_year::VARCHAR AS outlet_establishment_year
    FROM raw_known
), counts AS (
    SELECT entity, entity_id, attribute, cell, count(*) AS n
    FROM (
        SELECT 'item' AS entity, * FROM items UNPIVOT (cell FOR attribute IN (COLUMNS(* EXCLUDE (entity_id))))
        UNION ALL SELECT 'outlet', * FROM outlets UNPIVOT (cell FOR attribute IN (COLUMNS(* EXCLUDE (entity_id))))
    )
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT entity, entity_id, attribute, count(*) AS value_count, first(cell ORDER BY n DESC, cell) AS top_value,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM counts
GROUP BY entity, entity_id, attribute
HAVING count(*) > 1
