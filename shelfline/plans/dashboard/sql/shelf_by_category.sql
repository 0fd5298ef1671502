-- uses: wide_facts
SELECT
    item_category,
    (2 * sum(shelf_units) + sign(sum(shelf_units)) * count(shelf)) // (2 * count(shelf)) / 10000 AS avg_shelf,
    (2 * sum(price_units) + sign(sum(price_units)) * count(price)) // (2 * count(price)) / 100 AS avg_mrp,
    count(DISTINCT item_id) AS skus,
    round(sum(potential))::DOUBLE AS total_potential
FROM wide_facts
GROUP BY item_category
