"""Exact ranks and quantiles per group.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. This module counts
the rows per value and takes a cumulative sum of the counts instead, so it scales to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfline.functions.numbers import log_bucket
from shelfline.functions.sql import with_columns, literal, aliased_columns, partition_by
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.ordered import OrderedGroups

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# Adjacent bucket boundaries are about 0.5% apart.
BUCKETS_PER_DOUBLING = 128


def value_ranks(
    df: DataFrame, group_by: Sequence[str], value_col: str, count_expr: str = "count(*)"
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its frequency (`copies`), its
    cumulative frequency (`running_copies`) and the group's non-null count (`total_copies`).

    For weighted or pre-aggregated rows, pass the aggregate that gives the frequency as `count_expr`.
    """
    counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_by, value_col)
        .agg(*aliased_columns(copies=count_expr))
    )
    return (
        OrderedGroups.of(counts, group_by, [value_col])
        .with_totals(copies="copies")
        .rows
    )


def quantiles_from_ranks(
    ranks: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's named quantiles from `value_ranks` output, interpolating at probability * (n - 1)."""
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = _quantile_position(probability)
        lower = f"double(min({value_col}) FILTER (WHERE running_copies > floor({position})))"
        upper = (
            f"double(min({value_col}) FILTER (WHERE running_copies > ceil({position})))"
        )
        weight = f"max({position} - floor({position}))"
        quantile_exprs[name] = (
            f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
        )
    return ranks.groupBy(*group_by).agg(*aliased_columns(**quantile_exprs))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles for each group with a non-null value. Values must be finite or null.

    The result matches `quantiles_from_ranks` without shuffling every distinct value. The first pass builds a
    histogram of narrow buckets, and the second ranks only the values in buckets that contain a quantile.
    """
    bucketed = df.select(
        *group_by,
        value_col,
        *aliased_columns(bucket=log_bucket(value_col, BUCKETS_PER_DOUBLING)),
    )
    # Doubles span about half a million buckets, which bounds the size of this window. Nulls are counted separately.
    partition_clause = partition_by([*group_by, "bucket IS NULL"])
    histogram = with_columns(
        bucketed.groupBy(*group_by, "bucket").agg(*aliased_columns(copies="count(*)")),
        running_copies=f"sum(copies) OVER ({partition_clause} ORDER BY bucket)",
        total_copies=f"sum(copies) OVER ({partition_clause})",
    )
    contains_quantile = " OR ".join(
        f"running_copies > floor({position}) AND running_copies - copies <= ceil({position})"
        for position in map(_quantile_position, probabilities.values())
    )
    target_buckets = broadcast_if_small(
        histogram.where(contains_quantile).selectExpr(
            *group_by,
            "bucket",
            "running_copies - copies AS rows_below",
            "total_copies AS group_rows",
        )
    )
    bucket_ranks = value_ranks(
        null_safe_join(bucketed, target_buckets, [*group_by, "bucket"]),
        [*group_by, "rows_below", "group_rows"],
        value_col,
    )
    group_ranks = with_columns(
        bucket_ranks,
        running_copies="rows_below + running_copies",
        total_copies="group_rows",
    )
    return quantiles_from_ranks(group_ranks, group_by, value_col, probabilities)


def _quantile_position(share: float) -> str:
    return f"{literal(float(share))} * (total_copies - 1)"
