"""Helpers for building small test inputs and comparing Spark results against DuckDB."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.sources.tables import INPUT_SCHEMAS, create_small_df

NAN = float("nan")
INF = float("inf")
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
HEADER = ",".join(CATALOGUE_COLUMNS)

_DEFAULT_ROW = dict(
    zip(
        CATALOGUE_COLUMNS,
        (
            "I1",
            5.0,
            "Low Fat",
            0.1,
            "Tea",
            100.0,
            "O1",
            2000,
            "Small",
            "Tier 1",
            "Grocery Store",
        ),
    )
)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def listing(
    item: str | None = "I1", outlet: str | None = "O1", **values: Any
) -> dict[str, Any]:
    """Build a catalogue row from valid defaults, overridden by the given values."""
    return {
        **_DEFAULT_ROW,
        "item_identifier": item,
        "outlet_identifier": outlet,
        **values,
    }


def make_change(
    change_id: int,
    minute: float,
    item: str | None = "I1",
    outlet: str | None = "O1",
    delay: float = 0,
    **values: Any,
) -> dict[str, Any]:
    """Build an upsert event that takes effect `minute` minutes after START_TIME and is sent `delay` minutes later."""
    changed_at = START_TIME + timedelta(minutes=minute)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(minutes=delay),
        "change_type": "upsert",
        **listing(item, outlet, **values),
    }


def csv_line(item: str = "I1", outlet: str = "O1", **values: Any) -> str:
    return ",".join(str(value) for value in listing(item, outlet, **values).values())


def make_numbered_lines(files: Mapping[str, Sequence[str]]) -> list[dict[str, Any]]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return str(folder)


def write_parquet(
    path: Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_parquet(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_input_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    table_name: str = "raw_sales",
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_small_df(spark, rows, INPUT_SCHEMAS[table_name])


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).fieldNames()
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def collect_records(rows: DataFrame) -> list[dict[str, Any]]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_records(rows.select(*columns) if columns else rows)
        ),
        key=_row_sort_key,
    )


def collect_by_key(rows: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    return {row[key]: row for row in collect_records(rows)}


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(
            zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
        )
        for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_is_close, left, right)), f"{left} instead of {right}"


def _row_sort_key(row: Sequence[Any]) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change which rows are compared."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
