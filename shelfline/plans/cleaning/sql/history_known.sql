-- The sales extract with non-finite numbers and missing sizes as null.
SELECT * REPLACE (
    CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight,
    CASE WHEN isfinite(item_visibility) THEN item_visibility END AS item_visibility,
    CASE WHEN isfinite(item_mrp) THEN item_mrp END AS item_mrp,
    CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales,
    CASE WHEN NOT regexp_full_match(outlet_size, ' *|NaN') THEN outlet_size END AS outlet_size
)
FROM sales_history
