-- uses: revenue_by_category, top_ten_categories
SELECT * FROM revenue_by_category WHERE item_category IN (SELECT item_category FROM top_ten_categories)
