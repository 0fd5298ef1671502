-- uses: category_fills
-- The changes that name a listing, with the price, shelf fraction and potential that they set.
WITH rounded AS (
    SELECT item_identifier AS item_id, outlet_identifier AS outlet_id, change_id, changed_at, sent_at,
        change_type <> 'delete' AS is_live,
        try_cast(item_mrp::VARCHAR AS DECIMAL(12, 2)) AS price,
        try_cast(IF(item_visibility = 0, mean_visibility, item_visibility)::VARCHAR AS DECIMAL(12, 4)) AS shelf
    FROM listing_changes c
    LEFT JOIN category_fills f ON f.source_table = 'raw_sales' AND f.item_type = c.item_type
    WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
)
SELECT *, try_cast(round(price::DECIMAL(24, 2) * shelf, 4) AS DECIMAL(20, 4)) AS potential FROM rounded
