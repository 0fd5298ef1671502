-- uses: wide_facts
SELECT
    item_category,
    price AS item_mrp,
    (2 * sum(shelf_units) + sign(sum(shelf_units)) * count(shelf)) // (2 * count(shelf)) / 10000 AS avg_shelf,
    price_tier
FROM wide_facts
GROUP BY item_category, price, price_tier
