"""CSV header validation for a delivery. The load itself maps fields by position and ignores headers."""

from pyspark.sql import DataFrame

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.functions.sql import ascii_lower, literal, literals, aliased_columns

# Matches a comma and the column name after it. Unlike a data line, a header with an unbalanced quote is still parsed.
_HEADER_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_BYTE_ORDER_MARK = "\\A\ufeff"

# The header line with its byte order mark stripped; null if the result is empty.
HEADER_TEXT = f"nullif(regexp_replace(line_text, {literal(_BYTE_ORDER_MARK)}, ''), '')"


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's lowercased header with the expected columns."""
    fields_expr = (
        f"regexp_extract_all(',' || {HEADER_TEXT}, {literal(_HEADER_FIELD_PATTERN)}, 1)"
    )
    unquote_expr = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    names_expr = f"coalesce(transform({fields_expr}, field -> {ascii_lower(unquote_expr)}), array())"
    files = (
        lines.select("file_name")
        .distinct()
        .join(lines.where("line_no = 1"), "file_name", "left")
    )
    headers = files.select("file_name", *aliased_columns(names=names_expr))

    expected = f"array({literals(CATALOGUE_COLUMNS)})"
    return headers.select(
        "file_name",
        *aliased_columns(
            name_count="size(names)",
            missing_names=f"array_except({expected}, names)",
            extra_names=f"array_except(names, {expected})",
            status=f"""CASE
            WHEN size(array_distinct(names)) < size(names) THEN 'collision'
            WHEN names = {expected} THEN 'ok'
            WHEN array_sort(names) = array_sort({expected}) THEN 'reordered'
            ELSE 'different' END""",
        ),
    )
