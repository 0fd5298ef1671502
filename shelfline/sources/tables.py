"""Readers and schema validation for the Parquet input tables."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.catalogue import (
    CATALOGUE_SCHEMA,
    DELIVERY_LINES_SCHEMA,
    LISTING_CHANGES_SCHEMA,
    SALES_HISTORY_SCHEMA,
)
from shelfline.functions.sql import quoted

INPUT_SCHEMAS = {
    "raw_sales": CATALOGUE_SCHEMA,
    "sales_history": SALES_HISTORY_SCHEMA,
    "catalog_lines": DELIVERY_LINES_SCHEMA,
    "listing_changes": LISTING_CHANGES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a table does not match the schema that a job requires."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder `<data_dir>/<table_name>.parquet` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table_name)),
        INPUT_SCHEMAS[table_name],
        table_name,
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the declared columns in schema order. Names are matched case-insensitively and lowercased."""
    if _get_column_types(df.schema) == _get_column_types(schema):
        return df
    source_names = {column.lower(): column for column in df.columns}
    if len(source_names) < len(df.columns):
        raise SchemaError(
            f"{table_name} has column names that differ only in case: {df.columns}"
        )
    missing_columns = [
        column for column in schema.fieldNames() if column not in source_names
    ]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"cast({quoted(source_names[column])} AS {dtype}) AS {column}"
            for column, dtype in _get_column_types(schema)
        )
    )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise a single SchemaError listing every declared column that is missing or has the wrong type."""
    actual_types = dict(_get_column_types(df.schema))
    mismatches = [
        f"{column} is {actual_types.get(column, 'absent')}, expected {dtype}"
        for column, dtype in _get_column_types(schema)
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]
