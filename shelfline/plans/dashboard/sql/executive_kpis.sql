-- uses: wide_facts
SELECT
    count(DISTINCT item_id) AS total_skus,
    count(DISTINCT outlet_id) AS total_outlets,
    round(sum(potential))::DOUBLE AS total_potential,
    (2000 * count(*) FILTER (price_tier = 'Premium') + count(*)) // nullif(2 * count(*), 0) / 10 AS pct_premium,
    (2000 * count(*) FILTER (price_tier = 'Budget') + count(*)) // nullif(2 * count(*), 0) / 10 AS pct_budget,
    count(DISTINCT item_category) AS total_categories
FROM wide_facts
