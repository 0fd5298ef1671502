-- uses: revenue_by_category, shelf_by_category
SELECT item_category, t.total_potential, skus, avg_shelf, t.total_potential / skus AS efficiency
FROM (SELECT item_category, sum(coalesce(total_potential, 0)) AS total_potential FROM revenue_by_category GROUP BY ALL) t
JOIN shelf_by_category USING (item_category)
