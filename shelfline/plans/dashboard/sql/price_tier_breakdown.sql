-- uses: wide_facts
SELECT
    price_tier,
    count(DISTINCT item_id) AS skus,
    round(sum(potential))::DOUBLE AS revenue_potential,
    (2 * sum(price_units) + sign(sum(price_units)) * count(price)) // (2 * count(price)) / 100 AS avg_mrp
FROM wide_facts
GROUP BY price_tier
