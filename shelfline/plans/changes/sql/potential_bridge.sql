-- uses: wide_facts, priced_changes
WITH latest AS (
    SELECT * FROM priced_changes
    QUALIFY row_number() OVER (PARTITION BY item_id, outlet_id ORDER BY changed_at DESC, change_id DESC) = 1
), afterwards AS (
    SELECT item_id, outlet_id, price, shelf, potential FROM wide_facts ANTI JOIN latest USING (item_id, outlet_id)
    UNION ALL
    SELECT item_id, outlet_id, price, shelf, potential FROM latest WHERE is_live
), compared AS (
    SELECT coalesce(b.outlet_id, a.outlet_id) AS outlet_id, b.potential AS was, a.potential AS became,
        (a.price - b.price)::DECIMAL(24, 2) * b.shelf AS by_price,
        CASE
            WHEN b.item_id IS NULL THEN 'added'
            WHEN a.item_id IS NULL THEN 'removed'
            WHEN a.potential IS NULL OR b.potential IS NULL THEN 'missing'
            ELSE 'kept'
        END AS fate
    FROM wide_facts b FULL JOIN afterwards a ON a.item_id = b.item_id AND a.outlet_id = b.outlet_id
)
SELECT outlet_id,
    coalesce(sum(was), 0) AS old_potential,
    coalesce(sum(became) FILTER (fate = 'added'), 0) AS added_potential,
    coalesce(sum(was) FILTER (fate = 'removed'), 0) AS removed_potential,
    coalesce(sum(by_price) FILTER (fate = 'kept'), 0) AS price_effect,
    coalesce(sum(became - was - by_price) FILTER (fate = 'kept'), 0) AS shelf_effect,
    coalesce(sum(coalesce(became, 0) - coalesce(was, 0)) FILTER (fate = 'missing'), 0) AS missing_effect,
    coalesce(sum(became), 0) AS new_potential
FROM compared
GROUP BY outlet_id
