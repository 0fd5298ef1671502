"""Per-group row selection, distinct counts and union helpers."""

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField

from shelfline.functions.sql import (
    with_columns,
    key_hash,
    aliased_columns,
    partition_by,
)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top `limit` rows by the SQL expressions in `order_by`, numbered from 1 in `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `limit` rows per task.
    """
    row_number = f"row_number() OVER ({partition_by([key_hash(group_by), *group_by])} ORDER BY {', '.join(order_by)})"
    return with_columns(df, place=row_number).where(f"place <= {limit}")


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` values in each group."""
    non_key_cols = [column for column in df.columns if column not in group_by]
    selected = _select_row_per_group(
        df,
        group_by,
        f"max_by(struct({', '.join(non_key_cols)}), struct({', '.join(order_by)}))",
    )
    return selected.selectExpr(
        *(column if column in group_by else f"chosen.{column}" for column in df.columns)
    )


def min_numeric_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the decimal or int `order_by` columns of the row that sorts first in each group, nulls last.

    The columns are packed into a single wide decimal sort key. Unlike a struct, this lets Spark use
    hash aggregation and avoid a sort.
    """
    fields = [df.schema[column] for column in order_by]
    tiebreaker_aggs = {
        column: f"min_by({column}, {_packed_sort_key(fields[:index + 1])})"
        for index, column in enumerate(order_by)
        if index
    }
    return df.groupBy(*group_by).agg(
        *aliased_columns(**{order_by[0]: f"min({order_by[0]})"}, **tiebreaker_aggs)
    )


def min_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], varying: str
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts first in each group (strings by code point, nulls last).

    Intended for groups whose rows differ mainly in the numeric column `varying`. A hash aggregation first
    reduces each group to the few distinct combinations of the other columns, so only those are sorted.
    """
    label_cols = [column for column in order_by if column != varying]
    candidates = df.groupBy(*group_by, *label_cols).agg(
        *aliased_columns(**{varying: f"min({varying})"})
    )
    if not label_cols:
        return candidates
    selected = _select_row_per_group(
        candidates,
        group_by,
        f"min(struct({', '.join(f'{column} IS NULL, {column}' for column in order_by)}))",
    )
    return selected.selectExpr(*group_by, *(f"chosen.{column}" for column in order_by))


def count_distinct_per_group(
    df: DataFrame, group_id_col: str, value_col: str
) -> DataFrame:
    """Return the exact `distinct_count` of `value_col` per group. Group IDs must be integers from 0 up.

    Each value is shuffled with a bitmap of its groups, so one row covers up to 64 groups instead of one.
    """
    bitmaps = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(value_col, *aliased_columns(word=f"{group_id_col} div 64"))
        .agg(*aliased_columns(bits=f"bit_or(shiftleft(1L, int({group_id_col} % 64)))"))
    )
    bit_positions = with_columns(
        bitmaps.groupBy("word", "bits").count(), place="explode(sequence(0, 63))"
    )
    grouped = bit_positions.where("getbit(bits, place) = 1").groupBy(
        *aliased_columns(**{group_id_col: "word * 64 + place"})
    )
    return grouped.agg(*aliased_columns(distinct_count="sum(count)"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs
    # A DataFrame straight from `spark.range` is typed as a single number, and only gains columns after a select.
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        rest,
        first.selectExpr("*"),
    )


def combine_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Columns from empty DataFrames are null."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that stacked groups still appear when the input is empty."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )


def _packed_sort_key(fields: Sequence[StructField]) -> str:
    """Pack the columns into one exact, order-preserving decimal. Nulls sort just above their column's value range."""
    dtypes = [
        field.dataType if isinstance(field.dataType, DecimalType) else DecimalType()
        for field in fields
    ]
    if prod(2 * 10**dtype.precision for dtype in dtypes) >= 10**37:
        raise ValueError(
            f"{', '.join(field.name for field in fields)} do not fit into one decimal"
        )
    upper_bound = 10 ** (dtypes[-1].precision - dtypes[-1].scale)
    last_expr = f"coalesce({fields[-1].name}, {upper_bound}BD)"
    if len(fields) == 1:
        return last_expr
    # Scale the leading columns so that their smallest increment spans the full range of the last column.
    leading_expr = f"({_packed_sort_key(fields[:-1])}) * {2 * upper_bound * 10 ** dtypes[-2].scale}BD"
    precision = len(
        str(upper_bound * prod(2 * 10**dtype.precision for dtype in dtypes[:-1]))
    )
    return f"cast({leading_expr} AS decimal({precision}, 0)) + {last_expr}"


def _select_row_per_group(
    df: DataFrame, group_by: Sequence[str], agg_expr: str
) -> DataFrame:
    """Aggregate each group into one `chosen` struct. Partial aggregation before the shuffle avoids skew."""
    return df.groupBy(*aliased_columns(key_hash=key_hash(group_by)), *group_by).agg(
        *aliased_columns(chosen=agg_expr)
    )
