-- uses: executive_kpis, price_tier_breakdown, shelf_by_category, shelf_scatter
-- uses: outlet_profile, revenue_by_category, tier_by_outlet
SELECT 'executive_kpis' AS dataset, count(*) AS row_count, sum(total_potential) AS potential_total,
    NULL::DOUBLE AS shelf_total
FROM executive_kpis
UNION ALL SELECT 'price_tier_breakdown', count(*), sum(revenue_potential), NULL FROM price_tier_breakdown
UNION ALL SELECT 'shelf_by_category', count(*), sum(total_potential), sum(avg_shelf) FROM shelf_by_category
UNION ALL SELECT 'shelf_scatter', count(*), NULL, sum(avg_shelf) FROM shelf_scatter
UNION ALL SELECT 'outlet_profile', count(*), sum(total_potential), sum(avg_shelf) FROM outlet_profile
UNION ALL SELECT 'revenue_by_category', count(*), sum(total_potential), NULL FROM revenue_by_category
UNION ALL SELECT 'tier_by_outlet', count(*), sum(total_potential), NULL FROM tier_by_outlet
