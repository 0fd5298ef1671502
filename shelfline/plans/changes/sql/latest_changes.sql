SELECT * FROM listing_changes
WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_identifier, outlet_identifier ORDER BY changed_at DESC, change_id DESC) = 1
