-- uses: fact_sales, category_fills
-- The catalogue is rebuilt for the end of every day, instead of adding up differences.
WITH events AS (
    SELECT item_identifier AS item_id, outlet_identifier AS outlet_id, changed_at, change_id,
        make_timestamp(epoch_us(changed_at))::DATE AS event_day, change_type <> 'delete' AS is_live,
        try_cast(round(
            try_cast(item_mrp::VARCHAR AS DECIMAL(12, 2))::DECIMAL(24, 2)
            * try_cast(IF(item_visibility = 0, mean_visibility, item_visibility)::VARCHAR AS DECIMAL(12, 4)), 4
        ) AS DECIMAL(20, 4)) AS potential
    FROM listing_changes c
    LEFT JOIN category_fills f ON f.source_table = 'raw_sales' AND f.item_type = c.item_type
    WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
    UNION ALL
    SELECT item_id, outlet_id, NULL, NULL, '-infinity'::DATE, true, weighted_revenue_potential FROM fact_sales
), periods AS (
    SELECT *, lead(event_day, 1, 'infinity'::DATE) OVER (
        PARTITION BY item_id, outlet_id ORDER BY changed_at NULLS FIRST, change_id
    ) AS next_day
    FROM events
), days AS (
    SELECT event_day AS change_day, count(DISTINCT (item_id, outlet_id)) AS changed_listings
    FROM events WHERE change_id IS NOT NULL GROUP BY event_day
), closing AS (
    SELECT change_day, changed_listings, count(is_live) AS live_listings, coalesce(sum(potential), 0) AS total_potential
    FROM days LEFT JOIN (FROM periods WHERE is_live) ON event_day <= change_day AND change_day < next_day
    GROUP BY ALL
)
SELECT change_day, changed_listings, live_listings,
    total_potential - coalesce(
        lag(total_potential) OVER (ORDER BY change_day), (SELECT sum(weighted_revenue_potential) FROM fact_sales), 0
    ) AS potential_change,
    total_potential
FROM closing
