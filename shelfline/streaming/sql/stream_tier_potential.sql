-- uses: latest_changes
SELECT
    outlet_location_type AS outlet_tier,
    IF(price < 70, 'Budget', IF(price < 140, 'Mid-Range', 'Premium')) AS price_tier,
    count(*) AS listing_count,
    sum(coalesce(try_cast(round(price::DECIMAL(24, 2) * shelf, 4) AS DECIMAL(20, 4)), 0)) AS total_potential
FROM (
    SELECT *, try_cast(item_mrp::VARCHAR AS DECIMAL(12, 2)) AS price,
        try_cast(item_visibility::VARCHAR AS DECIMAL(12, 4)) AS shelf
    FROM latest_changes
    WHERE change_type <> 'delete'
)
GROUP BY ALL
