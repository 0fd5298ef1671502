-- uses: stg_sales, dim_product, dim_outlet, fact_sales
SELECT 'stg_sales' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count,
    count(DISTINCT item_id) AS item_count, count(DISTINCT outlet_id) AS outlet_count, sum(item_mrp) AS mrp_total
FROM stg_sales
UNION ALL
SELECT 'dim_product', 'marts', 'table', count(*), count(DISTINCT item_id), NULL, sum(item_mrp) FROM dim_product
UNION ALL
SELECT 'dim_outlet', 'marts', 'table', count(*), NULL, count(DISTINCT outlet_id), NULL FROM dim_outlet
UNION ALL
SELECT 'fact_sales', 'marts', 'table', count(*), count(DISTINCT item_id), count(DISTINCT outlet_id), sum(item_mrp)
FROM fact_sales
