-- uses: model_tests, stg_sales, dim_product, dim_outlet, fact_sales
WITH cells AS (
    SELECT model, column_name, failing_value, count(*) AS row_count
    FROM (
        SELECT 'stg_sales' AS model, COLUMNS(*)::VARCHAR FROM stg_sales
        UNION ALL BY NAME SELECT 'dim_product' AS model, COLUMNS(*)::VARCHAR FROM dim_product
        UNION ALL BY NAME SELECT 'dim_outlet' AS model, COLUMNS(*)::VARCHAR FROM dim_outlet
        UNION ALL BY NAME SELECT 'fact_sales' AS model, COLUMNS(*)::VARCHAR FROM fact_sales
    ) UNPIVOT (failing_value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
)
SELECT model, column_name, test_name, NULL::VARCHAR AS failing_value, failures AS row_count
FROM model_tests
WHERE test_name = 'not_null' AND NOT passed
UNION ALL
SELECT model, column_name, test_name, failing_value, row_count
FROM model_tests JOIN cells USING (model, column_name)
WHERE CASE test_name
    WHEN 'unique' THEN row_count > 1
    WHEN 'relationships' THEN IF(
        column_name = 'product_key',
        failing_value NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL),
        failing_value NOT IN (SELECT outlet_key FROM dim_outlet WHERE outlet_key IS NOT NULL)
    )
    WHEN 'accepted_values' THEN NOT regexp_full_match(failing_value, CASE column_name
        WHEN 'fat_content' THEN 'Low Fat|Regular'
        WHEN 'outlet_type' THEN 'Grocery Store|Supermarket Type[123]'
        WHEN 'outlet_tier' THEN 'Tier [123]'
        WHEN 'price_tier' THEN 'Budget|Mid-Range|Premium'
        WHEN 'outlet_type_rank' THEN '[1234]'
    END)
END
