-- uses: wide_facts
SELECT b.outlet_id, b.item_id, b.item_category, b.shelf AS item_shelf_fraction, count(*) AS premium_count,
    avg(p.shelf) AS premium_avg_shelf
FROM wide_facts b JOIN wide_facts p USING (outlet_id, item_category)
WHERE b.price_tier = 'Budget' AND p.price_tier = 'Premium' AND p.shelf IS NOT NULL
GROUP BY b.outlet_id, b.item_id, b.item_category, b.shelf
HAVING sum(b.shelf_units - p.shelf_units) > 0
