-- uses: history_known
-- One row per row of the sales extract and numeric column.
SELECT * FROM (
    SELECT row_number() OVER () AS row_no, item_weight, item_visibility, item_mrp,
        outlet_establishment_year::DOUBLE AS outlet_establishment_year, item_outlet_sales
    FROM (FROM history_known UNION ALL BY NAME SELECT NULL::DOUBLE AS item_weight)
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
