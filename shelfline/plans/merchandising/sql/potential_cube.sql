-- uses: wide_facts
SELECT grouping(item_category, price_tier, outlet_type, outlet_tier)::INTEGER AS rolled_up,
    item_category, price_tier, outlet_type, outlet_tier,
    count(*) AS fact_count, count(DISTINCT item_id) AS skus, sum(coalesce(potential, 0)) AS total_potential
FROM wide_facts
GROUP BY CUBE (item_category, price_tier, outlet_type, outlet_tier)
HAVING count(*) > 0
