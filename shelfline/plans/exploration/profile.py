"""Schema-driven data profiling for any table. Missing values are defined in `functions.missing`."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from shelfline.functions.missing import non_blank_or_null, normalise_missing
from shelfline.functions.numbers import rounded_ratio
from shelfline.functions.sql import (
    with_columns,
    literal,
    literals,
    aliased_columns,
    quoted,
    stack_expr,
)
from shelfline.functions.statistics import (
    approximate_quantiles,
    mode_from_counts,
    correlation,
    distinct_estimate,
    sample_skewness,
)
from shelfline.operators.ranks import QUARTILES, exact_quantiles
from shelfline.operators.rows import combine_single_rows, union_all, append_null_row
from shelfline.sources.tables import create_small_df

HISTOGRAM_BINS = 40


def numeric_column_exprs(rows: DataFrame) -> dict[str, str]:
    """Map each numeric column to a SQL expression that casts it to double, with missing values as null."""
    return {
        field.name: f"double({normalise_missing(field)})"
        for field in _get_fields_of_type(rows, NumericType)
    }


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type category, row count and non-missing count."""
    column_exprs = {field.name: normalise_missing(field) for field in rows.schema}
    ordinals = {
        field.name: str(position) for position, field in enumerate(rows.schema, start=1)
    }
    type_labels = {
        field.name: literal(_classify_data_type(field.dataType))
        for field in rows.schema
    }
    return _aggregate_per_column(
        rows,
        column_exprs,
        lambda column, expr: {
            "ordinal": ordinals[column],
            "kind": type_labels[column],
            "row_count": "count(*)",
            "filled_count": f"count({expr})",
        },
    )


def null_profile(column_profile: DataFrame) -> DataFrame:
    """Return the null count and percentage for columns with missing values, given `profile_columns` output."""
    return column_profile.where("filled_count < row_count").select(
        "column_name",
        *aliased_columns(
            null_count="row_count - filled_count",
            null_pct=rounded_ratio("100 * (row_count - filled_count)", "row_count", 2),
        ),
    )


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    column_exprs = numeric_column_exprs(rows)
    stats = _aggregate_per_column(
        rows,
        column_exprs,
        lambda _, expr: {
            "value_count": f"count({expr})",
            "mean_value": f"avg({expr})",
            "std_value": f"stddev_samp({expr})",
            "min_value": f"min({expr})",
            "max_value": f"max({expr})",
        },
    )
    quartiles = exact_quantiles(
        _melt(rows, column_exprs), ["column_name"], "value", QUARTILES
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Profile numeric columns in one pass: exact count, min and max; approximate distinct count and quartiles."""
    probabilities = f"array({literals(QUARTILES.values())})"
    return _aggregate_per_column(
        rows,
        numeric_column_exprs(rows),
        lambda _, expr: {
            "value_count": f"count({expr})",
            "min_value": f"min({expr})",
            "max_value": f"max({expr})",
            "distinct_estimate": distinct_estimate(expr),
            **{
                name: f"{approximate_quantiles(expr, probabilities)}[{index}]"
                for index, name in enumerate(QUARTILES)
            },
        },
    )


def describe_text(rows: DataFrame) -> DataFrame:
    """Return the count, exact distinct count and most frequent value of each string column."""

    def describe_column(field: StructField) -> DataFrame:
        counts = rows.groupBy(*aliased_columns(value=quoted(field.name))).count()
        return counts.selectExpr(f"{non_blank_or_null('value')} AS value", "count").agg(
            *aliased_columns(
                column_name=literal(field.name),
                value_count="coalesce(sum(count) FILTER (WHERE value IS NOT NULL), 0)",
                distinct_count="count(value)",
                top_value=mode_from_counts("value", "count"),
                top_count="max(count) FILTER (WHERE value IS NOT NULL)",
            )
        )

    # Column pruning limits each union branch to its own column, so the total cost is one table scan.
    return union_all(
        [describe_column(field) for field in _get_fields_of_type(rows, StringType)]
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Count exact duplicate rows. All missing values in a column are treated as equal."""
    row_counts = rows.groupBy(
        *aliased_columns(
            **{
                f"value_{i}": normalise_missing(field)
                for i, field in enumerate(rows.schema)
            }
        )
    ).count()
    return row_counts.agg(
        *aliased_columns(
            row_count="coalesce(sum(count), 0)",
            distinct_count="count(*)",
            duplicate_count="coalesce(sum(count - 1), 0)",
            repeated_count="count_if(count > 1)",
            max_copies="coalesce(max(count), 0)",
        )
    )


def compute_moments(rows: DataFrame, expr: str) -> DataFrame:
    """Return one row with the value count, mean, exact median and bias-corrected skewness of an expression."""
    values = rows.select(*aliased_columns(value=expr))
    moments = values.agg(
        *aliased_columns(
            value_count="count(value)",
            mean="avg(value)",
            skewness=sample_skewness("value"),
        )
    )
    return combine_single_rows(
        [moments, exact_quantiles(values, [], "value", {"median": 0.5})]
    )


def compute_histograms(
    rows: DataFrame, series_exprs: Mapping[str, str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of named expressions, including empty bins. The maximum falls in the last bin."""
    bounds = _aggregate_per_column(
        rows,
        series_exprs,
        lambda _, expr: {"low": f"min({expr})", "high": f"max({expr})"},
    )
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in bounds.where("low IS NOT NULL").collect()
    }
    bin_edges = create_small_df(
        rows.sparkSession,
        (
            {
                "series": name,
                "bin_no": bin_index,
                "bin_low": low + bin_index * (high - low) / bins,
                "bin_high": low + (bin_index + 1) * (high - low) / bins,
            }
            for name, (low, high) in ranges.items()
            for bin_index in range(bins)
        ),
        "series string, bin_no int, bin_low double, bin_high double",
    )
    if not ranges:
        return with_columns(bin_edges, row_count="0L")

    positions = rows.selectExpr(
        stack_expr(
            [
                {
                    "series": literal(name),
                    "position": f"try_divide({bins} * ({series_exprs[name]} - {literal(low)}), {literal(high - low)})",
                }
                for name, (low, high) in ranges.items()
            ]
        )
    )
    counts = (
        positions.where("position IS NOT NULL")
        .groupBy(
            "series",
            *aliased_columns(bin_no=f"int(least(floor(position), {bins - 1}))"),
        )
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return bin_edges.join(counts, ["series", "bin_no"], "left").fillna(0, ["row_count"])


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns, using pairwise-complete rows."""
    upper_triangle = _compute_correlations(
        rows, list(combinations_with_replacement(numeric_column_exprs(rows), 2))
    )
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "pair_count", "correlation"
    )


def correlation_with(rows: DataFrame, target_col: str) -> DataFrame:
    """Rank the numeric columns by their correlation with the target column, in descending order."""
    correlations = _compute_correlations(
        rows, [(column, target_col) for column in numeric_column_exprs(rows)]
    )
    rank_expr = "row_number() OVER (PARTITION BY column_b ORDER BY correlation DESC NULLS LAST, column_a)"
    return correlations.selectExpr(
        "column_a AS column_name", "correlation", f"{rank_expr} AS place"
    )


def _compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    column_exprs = numeric_column_exprs(rows)
    value_pairs = append_null_row(rows).selectExpr(
        stack_expr(
            [
                {"pair": str(i), "a": column_exprs[a], "b": column_exprs[b]}
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    masked_pairs = value_pairs.selectExpr(
        "pair", "IF(b IS NULL, NULL, a) AS x", "IF(a IS NULL, NULL, b) AS y"
    )
    pair_stats = masked_pairs.groupBy("pair").agg(
        *aliased_columns(pair_count="count(x)", correlation=correlation("x", "y"))
    )
    name_a_expr, name_b_expr = (
        f"array({literals(names)})[pair]" for names in zip(*pairs)
    )
    return pair_stats.select(
        *aliased_columns(
            column_a=name_a_expr,
            column_b=name_b_expr,
            pair_count="pair_count",
            correlation=f"IF({name_a_expr} = {name_b_expr}, sign(correlation), correlation)",
        )
    )


def _aggregate_per_column(
    rows: DataFrame,
    column_exprs: Mapping[str, str],
    build_aggs: Callable[[str, str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column from a single aggregation. `build_aggs` takes a column's name and SQL expression."""
    structs = (
        "named_struct('column_name', {}, {})".format(
            literal(column),
            ", ".join(
                f"{literal(name)}, {sql}"
                for name, sql in build_aggs(column, expr).items()
            ),
        )
        for column, expr in column_exprs.items()
    )
    return rows.agg(
        *aliased_columns(columns=f"array({', '.join(structs)})")
    ).selectExpr("inline(columns)")


def _melt(rows: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        stack_expr(
            [
                {"column_name": literal(name), "value": sql}
                for name, sql in column_exprs.items()
            ]
        )
    )


def _get_fields_of_type(
    rows: DataFrame, data_type: type[DataType]
) -> list[StructField]:
    return [field for field in rows.schema if isinstance(field.dataType, data_type)]


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"
