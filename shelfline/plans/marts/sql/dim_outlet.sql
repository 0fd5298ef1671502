-- uses: stg_sales
SELECT
    md5(outlet_id) AS outlet_key, outlet_id, outlet_type, outlet_size, outlet_tier, outlet_year_opened, outlet_age_years,
    coalesce(list_position(
        ['Grocery Store', 'Supermarket Type1', 'Supermarket Type2', 'Supermarket Type3'], outlet_type
    ), 0)::INTEGER AS outlet_type_rank
FROM stg_sales
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY outlet_type, outlet_tier, outlet_size, outlet_year_opened) = 1
