WITH headers AS (
    SELECT file_name,
        coalesce(list_transform(
            regexp_extract_all(
                ',' || nullif(regexp_replace(max(line_text) FILTER (line_no = 1), '^\x{FEFF}', ''), ''),
                ',((?:[^",]|"[^"]*"?)*)', 1
            ),
            lambda f: translate(
                IF(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            )
        ), []) AS given,
        [
            'item_identifier', 'item_weight', 'item_fat_content', 'item_visibility', 'item_type', 'item_mrp',
            'outlet_identifier', 'outlet_establishment_year', 'outlet_size', 'outlet_location_type', 'outlet_type'
        ] AS expected
    FROM catalog_lines
    GROUP BY file_name
)
SELECT file_name, len(given)::INTEGER AS name_count,
    list_filter(expected, lambda n: NOT list_contains(given, n)) AS missing_names,
    list_filter(given, lambda n, i: NOT list_contains(expected, n) AND list_position(given, n) = i) AS extra_names,
    CASE WHEN list_unique(given) < len(given) THEN 'collision' WHEN given = expected THEN 'ok'
         WHEN len(missing_names) + len(extra_names) = 0 THEN 'reordered' ELSE 'different' END AS status
FROM headers
