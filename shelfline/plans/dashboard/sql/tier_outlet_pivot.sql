-- uses: tier_by_outlet
SELECT
    outlet_tier,
    coalesce(sum(total_potential) FILTER (price_tier = 'Budget'), 0) AS budget,
    coalesce(sum(total_potential) FILTER (price_tier = 'Mid-Range'), 0) AS mid_range,
    coalesce(sum(total_potential) FILTER (price_tier = 'Premium'), 0) AS premium
FROM tier_by_outlet
WHERE outlet_tier IS NOT NULL
GROUP BY outlet_tier
