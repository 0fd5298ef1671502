-- uses: correlation_matrix
SELECT column_a AS column_name, correlation, (row_number() OVER (ORDER BY correlation DESC, column_a))::INTEGER AS place
FROM correlation_matrix
WHERE column_b = 'item_outlet_sales'
