"""Profile CSV files with any schema before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField

from shelfline.catalogue import SALES_HISTORY_SCHEMA
from shelfline.functions.missing import finite_or_null
from shelfline.functions.sql import (
    ascii_lower,
    with_columns,
    literal,
    literals,
    aliased_columns,
)
from shelfline.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    broadcast_materialised_if_small,
)
from shelfline.operators.ordered import OrderedGroups
from shelfline.operators.ranks import quantiles_from_ranks
from shelfline.plans.exploration.sales import write_eda_tables
from shelfline.plans.loading.headers import HEADER_TEXT, check_headers
from shelfline.plans.loading.ingest import (
    REJECTED_COLUMNS,
    REJECTED_TABLE,
    count_reject_reasons,
)
from shelfline.session import run_parallel_or_raise
from shelfline.sources.delivery import (
    IS_ACCEPTED,
    IS_DATA_LINE,
    parse_number,
    split_csv_fields,
    parse_lines,
    read_delivery,
    null_if_missing,
)
from shelfline.sources.scratch import materialize, scratch_scope
from shelfline.sources.store import Draft, Store

PROFILE_TABLE = "column_profiles"

_COLUMN_KEY = ["file_name", "position"]


def profile_folder(
    spark: SparkSession, input_folder: str, report_folder: str
) -> DataFrame:
    """Profile the CSV files under a folder using `profile_lines`."""
    with scratch_scope():
        return profile_lines(
            read_delivery(spark, input_folder), Store(spark, report_folder)
        )


def profile_lines(lines: DataFrame, report_store: Store) -> DataFrame:
    """Overwrite the report tables and return each file's column profiles, without loading the data.

    The report also includes the header check and the lines a load would reject. Files that have the sales extract's
    columns, in any order, are combined to produce the sales EDA tables.
    """
    with scratch_scope(), report_store.update(from_scratch=True) as draft:
        header_lines = lines.where("line_no = 1").select(
            "file_name", *aliased_columns(header=HEADER_TEXT)
        )
        names_expr = (
            f"transform({split_csv_fields('header')}, name -> {ascii_lower('name')})"
        )
        headers = materialize(
            header_lines.select("file_name", *aliased_columns(names=names_expr)).where(
                "names IS NOT NULL"
            )
        )
        fields_df = lines.where(IS_DATA_LINE).select(
            "file_name", *aliased_columns(fields=split_csv_fields("line_text"))
        )
        return run_parallel_or_raise(
            report_store.spark,
            {
                "profile": lambda: draft.replace(
                    PROFILE_TABLE, _build_column_profiles(headers, fields_df)
                ),
                "headers": lambda: draft.replace("header_check", check_headers(lines)),
                "rejects": lambda: _write_reject_tables(lines, draft),
                "sales": lambda: _write_sales_eda(headers, fields_df, draft),
            },
        )["profile"]


def _build_column_profiles(headers: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Profile each column, skipping lines with an unclosed quote or a field count that differs from the header."""
    header_widths = broadcast_materialised_if_small(
        headers.selectExpr("file_name", "size(names) AS width")
    )
    # A skipped line becomes one cell with a null position, so all counts are computed in a single pass.
    cells = null_safe_join(fields_df, header_widths, ["file_name"]).selectExpr(
        "file_name",
        "posexplode_outer(IF(size(fields) = width, fields, NULL)) AS (place, field)",
    )
    value_counts = cells.groupBy(
        "file_name",
        *aliased_columns(position="place + 1", value=null_if_missing("field")),
    ).count()
    value_counts = materialize(
        with_columns(
            value_counts, number=finite_or_null(parse_number("value", DoubleType()))
        )
    )

    count_exprs = {
        "row_count": "sum(count)",
        "null_count": "sum(count) FILTER (WHERE value IS NULL)",
        "number_count": "sum(count) FILTER (WHERE number IS NOT NULL)",
        "distinct_count": "count(value)",
    }
    column_stats = value_counts.groupBy(*_COLUMN_KEY).agg(
        *aliased_columns(
            **count_exprs, min_value="min(number)", max_value="max(number)"
        )
    )
    numeric_counts = (
        value_counts.where("number IS NOT NULL")
        .groupBy(*_COLUMN_KEY, "number")
        .agg(*aliased_columns(copies="sum(count)"))
    )
    ranks = (
        OrderedGroups.of(numeric_counts, _COLUMN_KEY, ["number"])
        .with_totals(copies="copies")
        .rows
    )
    skipped_counts = value_counts.where("position IS NULL").selectExpr(
        "file_name", "count AS skipped_lines"
    )

    profiles = with_columns(
        headers.selectExpr("file_name", "posexplode(names) AS (place, column_name)"),
        position="place + 1",
    )
    for stats_df in (
        column_stats,
        quantiles_from_ranks(ranks, _COLUMN_KEY, "number", {"median_value": 0.5}),
    ):
        profiles = profiles.join(stats_df, _COLUMN_KEY, "left")
    type_expr = "CASE row_count - null_count WHEN 0 THEN 'empty' WHEN number_count THEN 'number' ELSE 'text' END"
    return (
        profiles.join(skipped_counts, "file_name", "left")
        .fillna(0, [*count_exprs, "skipped_lines"])
        .select(
            *_COLUMN_KEY,
            "column_name",
            "row_count",
            "skipped_lines",
            "null_count",
            "number_count",
            "distinct_count",
            *aliased_columns(kind=type_expr),
            "min_value",
            "median_value",
            "max_value",
        )
    )


def _write_reject_tables(lines: DataFrame, draft: Draft) -> None:
    rejected_df = draft.replace(
        REJECTED_TABLE,
        parse_lines(lines).where(f"NOT {IS_ACCEPTED}").select(*REJECTED_COLUMNS),
    )
    draft.replace("reject_reasons", count_reject_reasons(rejected_df))


def _write_sales_eda(headers: DataFrame, fields_df: DataFrame, draft: Draft) -> None:
    """Write the sales EDA tables, mapping fields by name. Non-numeric values in numeric columns count as missing."""

    def parse_field(field: StructField) -> str:
        text_expr = null_if_missing(f"get(fields, {field.name})")
        return (
            text_expr
            if field.dataType == StringType()
            else parse_number(text_expr, field.dataType)
        )

    expected_columns = SALES_HISTORY_SCHEMA.fieldNames()
    sales_headers = headers.where(
        f"array_sort(names) = array({literals(sorted(expected_columns))})"
    )
    if sales_headers.isEmpty():
        return
    index_exprs = {
        name: f"int(array_position(names, {literal(name)})) - 1"
        for name in expected_columns
    }
    sales_df = null_safe_join(
        fields_df,
        broadcast_if_small(
            sales_headers.select("file_name", *aliased_columns(**index_exprs))
        ),
        ["file_name"],
    )
    parsed_columns = aliased_columns(
        **{field.name: parse_field(field) for field in SALES_HISTORY_SCHEMA}
    )
    write_eda_tables(
        materialize(
            sales_df.where(f"size(fields) = {len(expected_columns)}").select(
                *parsed_columns
            )
        ),
        draft,
    )
