-- uses: price_tier_breakdown, tier_sku_share, outlet_profile, shelf_by_category, category_efficiency
WITH tier AS (
    FROM price_tier_breakdown WHERE revenue_potential IS NOT NULL ORDER BY revenue_potential DESC, price_tier LIMIT 1
), best AS (
    FROM outlet_profile WHERE total_potential IS NOT NULL
    ORDER BY total_potential DESC, outlet_type, outlet_tier, outlet_size LIMIT 1
), shelves AS (
    FROM shelf_by_category WHERE item_category IS NOT NULL AND avg_shelf IS NOT NULL
), leader AS (
    FROM category_efficiency ORDER BY total_potential DESC, item_category LIMIT 1
)
SELECT
    (SELECT price_tier FROM tier) AS top_tier,
    (SELECT revenue_potential FROM tier) AS top_tier_potential,
    coalesce((SELECT sku_pct FROM tier_sku_share WHERE price_tier = 'Budget'), 0) AS budget_sku_pct,
    (SELECT outlet_type FROM best) AS best_outlet_type,
    (SELECT outlet_tier FROM best) AS best_outlet_tier,
    (SELECT total_potential FROM best) AS best_outlet_potential,
    (SELECT catalog_breadth FROM best) AS best_outlet_breadth,
    (SELECT item_category FROM shelves ORDER BY avg_shelf DESC, item_category LIMIT 1) AS most_visible_category,
    (SELECT item_category FROM shelves ORDER BY avg_shelf, item_category LIMIT 1) AS least_visible_category,
    (SELECT item_category FROM leader) AS leading_category,
    (SELECT total_potential FROM leader) AS leading_potential,
    (SELECT item_category FROM category_efficiency ORDER BY efficiency DESC, item_category LIMIT 1)
        AS most_efficient_category
