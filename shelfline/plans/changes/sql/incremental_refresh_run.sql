-- uses: wide_facts, priced_changes, dim_product, dim_outlet
-- Each stage is worked out on its own, from the catalogue and all changes sent by then.
WITH events AS (
    SELECT item_id, outlet_id, price_tier, price, potential, change_id, changed_at, is_live,
        IF(epoch(sent_at) < epoch(TIMESTAMP '2024-04-01'), 1, 2) AS known_from
    FROM priced_changes JOIN dim_product USING (item_id) JOIN dim_outlet USING (outlet_id)
    UNION ALL
    SELECT item_id, outlet_id, price_tier, price, potential, NULL, NULL, true, 0 FROM wide_facts
), states AS (
    SELECT *
    FROM events
    JOIN (VALUES ('built', 0), ('first_update', 1), ('second_update', 2)) s(stage, step) ON known_from <= step
    QUALIFY row_number() OVER (
        PARTITION BY stage, item_id, outlet_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
), ranked AS (
    SELECT *, (price * 100)::HUGEINT AS cents,
        row_number() OVER (PARTITION BY stage, outlet_id ORDER BY potential DESC NULLS LAST, item_id) AS place
    FROM states
    WHERE is_live
)
SELECT stage, price_tier, count(*) AS fact_count, count(change_id) AS changed_facts, count(DISTINCT item_id) AS skus,
    round(sum(potential))::DOUBLE AS revenue_potential,
    (2 * sum(cents) + sign(sum(cents)) * count(price)) // (2 * count(price)) / 100 AS avg_mrp,
    count(potential) FILTER (place <= 10) AS top_listings
FROM ranked
GROUP BY stage, price_tier
