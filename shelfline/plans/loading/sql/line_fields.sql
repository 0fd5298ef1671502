-- Every line that has any text, with its unquoted fields and whether it closes all its quotes.
WITH texts AS (
    SELECT file_name, line_no,
        IF(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS content
    FROM catalog_lines
)
SELECT file_name, line_no,
    regexp_full_match(content || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') AS balanced,
    list_transform(
        regexp_extract_all(content || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1),
        lambda f: replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(f, '^"(?:[^"]|"")*"', '')
    ) AS texts
FROM texts
WHERE content <> ''
