"""Expose the staging view and marts to plain SQL under stable view names in the Spark catalog.

Each view reads the folders of a single published version, so it never exposes a partially written table.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import AS_OF_YEAR
from shelfline.functions.sql import literal, aliased_columns, quoted, stack_expr
from shelfline.operators.rows import union_all
from shelfline.plans.cleaning.gate import CLEAN_TABLE
from shelfline.plans.marts.descriptions import COLUMN_DESCRIPTIONS
from shelfline.plans.marts.models import MART_TABLES, STAGING_VIEW, staging_columns
from shelfline.sources.files import Folder
from shelfline.sources.store import Draft, Snapshot, Store

DEFAULT_PREFIX = "public"

_PREFIX_METADATA_KEY = "name_prefix"


def get_view_names(prefix: str = DEFAULT_PREFIX) -> dict[str, str]:
    """Map each model to its qualified view name in the catalog."""
    if not re.fullmatch(r"\w+", prefix, re.ASCII):
        raise ValueError(
            f"A prefix may hold only letters, digits and underscores: {prefix!r}"
        )
    layers = {STAGING_VIEW: "staging", **dict.fromkeys(MART_TABLES, "marts")}
    return {model: f"{prefix}_{layer}.{model}" for model, layer in layers.items()}


def publish_views(store: Store, prefix: str = DEFAULT_PREFIX) -> None:
    """Register views over the stored marts without rebuilding them. Later builds and merges refresh the views."""
    get_view_names(prefix)
    if store.snapshot().notes.get(_PREFIX_METADATA_KEY) != prefix:
        with store.update() as draft:
            draft.notes[_PREFIX_METADATA_KEY] = prefix
    _register_views(store.snapshot())


@contextmanager
def updating_marts(store: Store, from_scratch: bool = False) -> Iterator[Draft]:
    """Yield a draft of the marts, publish it on exit, then point any catalog views at the new version."""
    with store.update(from_scratch) as draft:
        yield draft
    if _PREFIX_METADATA_KEY in draft.notes:
        _register_views(draft)


def get_clean_snapshot(marts: Snapshot) -> Snapshot:
    """Return the snapshot holding the clean table: `marts` if built directly from raw rows, else the clean store's."""
    return marts if CLEAN_TABLE in marts else marts.store.beside("clean").snapshot()


def data_dictionary(spark: SparkSession, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """List every column of the published views with its position, type, description, row count and non-null count."""

    def describe_view(view_name: str) -> DataFrame:
        df = spark.table(view_name)
        counts = df.agg(
            *aliased_columns(
                row_count="count(*)",
                **{column: f"count({column})" for column in df.columns},
            )
        )
        return counts.selectExpr(
            f"{literal(view_name)} AS table_name",
            stack_expr(
                [
                    {
                        "column_name": literal(field.name),
                        "position": str(position),
                        "data_type": literal(field.dataType.simpleString()),
                        "description": literal(field.metadata["comment"]),
                        "row_count": "row_count",
                        "filled_rows": field.name,
                    }
                    for position, field in enumerate(df.schema, start=1)
                ]
            ),
        )

    return union_all(
        [describe_view(view_name) for view_name in get_view_names(prefix).values()]
    )


def _register_views(marts: Snapshot) -> None:
    view_names = get_view_names(marts.notes[_PREFIX_METADATA_KEY])
    staging_exprs = staging_columns(marts.notes.get("as_of_year", AS_OF_YEAR))
    _create_view(
        view_names[STAGING_VIEW], staging_exprs, get_clean_snapshot(marts), CLEAN_TABLE
    )
    for table in MART_TABLES:
        # Exclude change_id, which merges add, to keep the view's schema stable.
        column_exprs = {
            column: column
            for column in marts.read(table).columns
            if column != "change_id"
        }
        _create_view(view_names[table], column_exprs, marts, table)


def _create_view(
    view_name: str, column_exprs: Mapping[str, str], snapshot: Snapshot, table: str
) -> None:
    spark = snapshot.store.spark
    if folders := snapshot.folders(table):
        relation = "parquet." + quoted(
            f"{Folder(spark, snapshot.store.path).qualified}/{{{','.join(folders)}}}"
        )
    else:
        typed_nulls = ", ".join(
            f"cast(NULL AS {data_type}) AS {column}"
            for column, data_type in snapshot.read(table).dtypes
        )
        relation = f"(SELECT {typed_nulls} WHERE false)"
    column_defs = ", ".join(
        f"{column} COMMENT {literal(COLUMN_DESCRIPTIONS[column])}"
        for column in column_exprs
    )
    select_list = ", ".join(
        f"{expr} AS {column}" for column, expr in column_exprs.items()
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view_name.partition('.')[0]}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} ({column_defs}) AS SELECT {select_list} FROM {relation}"
    )
