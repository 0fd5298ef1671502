-- uses: stg_sales, dim_product, dim_outlet, fact_sales
WITH columns_of AS (
    SELECT 'stg_sales' AS model, * FROM (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM stg_sales)
        UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', * FROM (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (item_weight_kg))) AS '\0' FROM dim_product
    ) UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_outlet', * FROM (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (outlet_size))) AS '\0' FROM dim_outlet
    ) UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_sales', * FROM (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM fact_sales)
        UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT model, column_name, cell, count(*) AS n
    FROM (
        SELECT 'stg_sales' AS model, COLUMNS(*)::VARCHAR FROM stg_sales
        UNION ALL BY NAME SELECT 'dim_product' AS model, COLUMNS(*)::VARCHAR FROM dim_product
        UNION ALL BY NAME SELECT 'dim_outlet' AS model, COLUMNS(*)::VARCHAR FROM dim_outlet
        UNION ALL BY NAME SELECT 'fact_sales' AS model, COLUMNS(*)::VARCHAR FROM fact_sales
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
), accepted(column_name, pattern) AS (
    VALUES ('fat_content', 'Low Fat|Regular'), ('outlet_type', 'Grocery Store|Supermarket Type[123]'),
        ('outlet_tier', 'Tier [123]'), ('price_tier', 'Budget|Mid-Range|Premium'), ('outlet_type_rank', '[1234]')
), results AS (
    SELECT model, column_name, 'not_null' AS test_name, null_rows AS failures FROM columns_of
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(cell) FILTER (NOT regexp_full_match(cell, pattern))
    FROM columns_of JOIN accepted USING (column_name) LEFT JOIN cells USING (model, column_name)
    WHERE (model, column_name) <> ('dim_outlet', 'outlet_type_rank')
    GROUP BY model, column_name
    UNION ALL
    SELECT model, column_name, 'unique', count(*) FILTER (n > 1)
    FROM columns_of LEFT JOIN cells USING (model, column_name)
    WHERE column_name = 'fact_key'
        OR model LIKE 'dim%' AND column_name IN ('product_key', 'item_id', 'outlet_key', 'outlet_id')
    GROUP BY model, column_name
    UNION ALL
    SELECT 'fact_sales', 'product_key', 'relationships', count(product_key)
    FROM fact_sales ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_sales', 'outlet_key', 'relationships', count(outlet_key)
    FROM fact_sales ANTI JOIN dim_outlet USING (outlet_key)
)
SELECT *, failures = 0 AS passed FROM results
