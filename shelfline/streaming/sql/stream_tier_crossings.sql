-- A price rounds to 70.00 from 69.995 on, and to 140.00 from 139.995.
WITH events AS (
    SELECT DISTINCT change_id, item_identifier, outlet_identifier, changed_at, item_mrp,
        CASE WHEN change_type = 'delete' THEN NULL WHEN item_mrp < '69.995'::DOUBLE THEN 'Budget'
             WHEN item_mrp < '139.995'::DOUBLE THEN 'Mid-Range' ELSE 'Premium' END AS tier
    FROM listing_changes
    WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
        AND sent_at <= changed_at + INTERVAL 86400 SECOND AND (change_type = 'delete' OR isfinite(item_mrp))
)
SELECT change_id, item_identifier, outlet_identifier, changed_at, lag(item_mrp) OVER in_order AS old_price,
    item_mrp AS new_price, lag(tier) OVER in_order AS old_tier, tier AS new_tier
FROM events
WINDOW in_order AS (PARTITION BY item_identifier, outlet_identifier ORDER BY changed_at, change_id)
QUALIFY old_tier <> new_tier
