WITH instants AS (
    SELECT item_identifier, outlet_identifier, changed_at,
        IF(change_type = 'delete', NULL, try_cast(item_mrp::VARCHAR AS DECIMAL(12, 2))) AS price
    FROM listing_changes
    WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL AND (change_type = 'delete' OR price IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY item_identifier, outlet_identifier, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_identifier, outlet_identifier ORDER BY changed_at)
)
SELECT item_identifier, outlet_identifier, price, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY item_identifier, outlet_identifier ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
QUALIFY price IS NOT NULL
