-- uses: category_efficiency
SELECT (row_number() OVER (ORDER BY total_potential DESC, item_category))::INTEGER AS place, item_category, total_potential
FROM category_efficiency
QUALIFY place <= 10
