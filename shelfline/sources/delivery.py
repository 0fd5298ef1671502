"""Reading and parsing deliveries: folders of CSV files with a header line and one listing per line.

A delivery is read as text, and each line's fields are mapped to the declared schema by position.
Spark's CSV reader is not used because it does not report line numbers, supports only one null token
and accepts lines that are truncated inside a quoted field.
"""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from shelfline.catalogue import CATALOGUE_SCHEMA, CATALOGUE_COLUMNS
from shelfline.functions.missing import finite_or_null
from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.operators.joins import broadcast_if_small
from shelfline.sources.files import Folder
from shelfline.sources.scratch import materialize

# Tokens that represent a missing value in source exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL", "None")

# Source position of a scanned line. `piece` is the starting byte offset of the file split that one task reads, and
# `place` is a row ID that is consecutive within that split.
LINE_POSITION_COLUMNS = ("file_name", "piece", "place")

IS_DATA_LINE = "line_no > 1 AND line_text <> ''"
IS_ACCEPTED = "reject_reason IS NULL"

# Broadcast threshold for the split list. At one row per 128 MB of text, it covers about 100 TB in large files.
_SPLIT_LIST_BYTES = 256 * 2**20

# Spark skips files with these names. The second pattern matches tool-generated marker files, which contain no data.
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
_MARKER_FILE_PATTERN = re.compile(r"(.*/)?(_SUCCESS|\.DS_Store|\.[^/]*\.crc)")

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
_VALID_QUOTING_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"
_NUMBER_PATTERNS = {
    DoubleType(): r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z",
    IntegerType(): r"\A *+[+-]?+[0-9]++ *+\z",
}


class DeliveryError(Exception):
    """Raised before any data is read if a delivery contains files that Spark would skip."""


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as file_name (relative to the folder), line_no (1-based) and line_text.

    The lines are materialized first because a second scan could split the files differently. Jobs that do not
    need line numbers can avoid that copy by using `scan_delivery`.
    """
    lines_df = materialize(scan_delivery(spark, folder))
    return with_line_numbers(lines_df, compute_line_offsets(lines_df)).select(
        "file_name", "line_no", "line_text"
    )


def scan_delivery(
    spark: SparkSession,
    folder: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Scan every line under a folder, including headers, as `LINE_POSITION_COLUMNS` and line_text.

    Evaluate the result only once. Raises `DeliveryError` if Spark would skip files because of their names.
    """
    if hidden_files := list_hidden_files(spark, folder):
        raise DeliveryError(
            f"Spark cannot read files with these names; rename or remove them: {', '.join(hidden_files)}"
        )
    text_df = (
        (reader or spark.read)
        .options(recursiveFileLookup=True, lineSep="\n")
        .text(str(folder))
    )
    lines_df = text_df.select(
        *aliased_columns(
            file_name=_relative_path_sql(
                "_metadata.file_path", Folder(spark, folder).uri_path
            ),
            piece="_metadata.file_block_start",
            line_text="IF(endswith(value, char(13)), left(value, length(value) - 1), value)",
        )
    )
    return lines_df if lines_df.isStreaming else with_line_positions(lines_df)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders that Spark skips because of their names, excluding marker files."""
    return [
        name
        for name in Folder(spark, folder).find_at_any_depth(_HIDDEN_FILE_GLOB)
        if not _MARKER_FILE_PATTERN.fullmatch(name)
    ]


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add the `place` row ID in scan order. For a stream, apply this to each micro-batch."""
    return with_columns(lines_df, place="monotonically_increasing_id()")


def compute_line_offsets(positions_df: DataFrame) -> DataFrame:
    """Compute each file split's offset from `place` to line number. Requires the positions of all lines."""
    splits_df = positions_df.groupBy(*LINE_POSITION_COLUMNS[:2]).agg(
        *aliased_columns(first_place="min(place)", line_count="count(*)")
    )
    running_count_expr = "sum(line_count) OVER (PARTITION BY file_name ORDER BY piece)"
    offsets_df = splits_df.select(
        *LINE_POSITION_COLUMNS[:2],
        *aliased_columns(shift=f"{running_count_expr} - line_count - first_place + 1"),
    )
    return broadcast_if_small(offsets_df, _SPLIT_LIST_BYTES)


def with_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add line_no to any subset of the lines, without shuffling a whole file into one partition."""
    return with_columns(
        lines_df.join(offsets_df, list(LINE_POSITION_COLUMNS[:2])),
        line_no="place + shift",
    ).drop("shift")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines with `parse_text`, skipping headers and empty lines."""
    return parse_text(lines_df.where(IS_DATA_LINE))


def parse_text(lines_df: DataFrame) -> DataFrame:
    """Add the parsed catalogue columns and a reject_reason, which is null for valid lines."""
    fields_df = lines_df.selectExpr("*", f"{split_csv_fields('line_text')} AS fields")
    strings_df = fields_df.selectExpr(
        "*",
        *(
            f"{null_if_missing(f'get(fields, {index})')} AS {column}"
            for index, column in enumerate(CATALOGUE_COLUMNS)
        ),
    )
    numeric_fields = [
        field for field in CATALOGUE_SCHEMA if field.dataType != StringType()
    ]
    typed_df = strings_df.selectExpr(
        "*",
        *(
            f"{parse_number(field.name, field.dataType)} AS parsed_{field.name}"
            for field in numeric_fields
        ),
    )
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND {finite_or_null(f'double(parsed_{name})')} IS NULL THEN 'bad number in {name}'"
        for name in (field.name for field in numeric_fields)
    )
    reason_expr = (
        "CASE WHEN fields IS NULL THEN 'unbalanced quotes' "
        f"WHEN size(fields) <> {len(CATALOGUE_SCHEMA)} THEN 'wrong field count' {invalid_number_cases} END"
    )
    value_exprs = [
        (
            f"parsed_{field.name} AS {field.name}"
            if field in numeric_fields
            else field.name
        )
        for field in CATALOGUE_SCHEMA
    ]
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the line for each column they use.
    return typed_df.selectExpr(
        *lines_df.columns,
        f"inline(array(struct({', '.join(value_exprs)}, {reason_expr} AS reject_reason)))",
    )


def split_csv_fields(line: str) -> str:
    """Build SQL to split and unquote a CSV line; null if a quote is unclosed. Text after a closing quote is kept."""
    fields_expr = (
        f"regexp_extract_all({line} || ',', {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    quoted_text, trailing_text = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} || ',' RLIKE {literal(_VALID_QUOTING_PATTERN)} THEN transform({fields_expr}, "
        f"""field -> IF(startswith(field, '"'), replace({quoted_text}, '""', '"') || {trailing_text}, field)) END"""
    )


def null_if_missing(field: str) -> str:
    """Build SQL that returns null if the field is one of `MISSING_TOKENS`, and the field otherwise."""
    return (
        f"IF(array_contains(array({literals(MISSING_TOKENS)}), {field}), NULL, {field})"
    )


def parse_number(text: str, dtype: DataType) -> str:
    """Build SQL to parse a double or integer; null if invalid. A plain cast also accepts words, hex and suffixes."""
    return f"CASE WHEN {text} RLIKE {literal(_NUMBER_PATTERNS[dtype])} THEN try_cast({text} AS {dtype.simpleString()}) END"


def _relative_path_sql(file_uri: str, folder_path: str) -> str:
    """Build SQL that converts a file URI to a URL-decoded path relative to the folder."""
    decoded_path = f"url_decode(replace(regexp_replace({file_uri}, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    relative_path = f"substr({decoded_path}, {len(folder_path.rstrip('/')) + 2})"
    return f"coalesce(nullif({relative_path}, ''), substring_index({decoded_path}, '/', -1))"
