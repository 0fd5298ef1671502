"""Exploratory data analysis (EDA) of the sales extract."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.catalogue import SALES_COLUMN, SALES_HISTORY_SCHEMA
from shelfline.functions.missing import non_blank_or_null, finite_or_null
from shelfline.functions.numbers import rounded_ratio
from shelfline.functions.sql import literal, aliased_columns, stack_expr
from shelfline.functions.statistics import mode_from_counts, sample_skewness
from shelfline.operators.rows import combine_single_rows
from shelfline.plans.exploration import profile
from shelfline.session import run_parallel_or_raise
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Draft, Store
from shelfline.sources.tables import conform_to_schema

_FINITE_SALES = finite_or_null(SALES_COLUMN)


def sales_histograms(history: DataFrame) -> DataFrame:
    """Compute histograms of sales and ln(1 + sales). The log transform makes right-skewed sales nearly normal."""
    return profile.compute_histograms(
        history, {"plain": _FINITE_SALES, "log": f"log1p({_FINITE_SALES})"}
    )


def sales_moments(history: DataFrame) -> DataFrame:
    """Return one row with the count, mean, exact median and skewness of sales."""
    return profile.compute_moments(history, _FINITE_SALES).selectExpr(
        "value_count",
        "mean AS sales_mean",
        "median AS sales_median",
        "skewness AS sales_skewness",
    )


def sales_by_category(history: DataFrame) -> DataFrame:
    """Return the total, mean and count of sales per category, in descending order of total."""
    category_stats = (
        history.where("item_type IS NOT NULL")
        .groupBy("item_type")
        .agg(
            *aliased_columns(
                total_sales=f"coalesce(sum({_FINITE_SALES}), 0D)",
                avg_sales=f"avg({_FINITE_SALES})",
                n_items=f"count({_FINITE_SALES})",
            )
        )
    )
    return category_stats.orderBy(F.desc("total_sales"), "item_type")


def sales_by_outlet_attribute(history: DataFrame) -> DataFrame:
    """Return mean sales per outlet type and per outlet size, ascending. Missing labels are excluded, not imputed."""
    unpivoted = history.selectExpr(
        f"{_FINITE_SALES} AS sales",
        stack_expr(
            [
                {"attribute": literal(column), "label": non_blank_or_null(column)}
                for column in ("outlet_type", "outlet_size")
            ]
        ),
    )
    return (
        unpivoted.where("label IS NOT NULL")
        .groupBy("attribute", "label")
        .agg(*aliased_columns(value_count="count(sales)", avg_sales="avg(sales)"))
        .orderBy("attribute", F.asc_nulls_last("avg_sales"), "label")
    )


def publish_eda_report(extract: DataFrame, store: Store) -> DataFrame:
    """Overwrite the store's tables with the full EDA report and return its summary row."""
    with scratch_scope(), store.update(from_scratch=True) as draft:
        return write_eda_tables(extract, draft)


def write_eda_tables(extract: DataFrame, draft: Draft) -> DataFrame:
    """Write the EDA tables to a draft version of a store and return the summary row."""
    history = conform_to_schema(extract, SALES_HISTORY_SCHEMA, "the sales extract")
    analyses = {
        "columns": profile.profile_columns,
        "numeric_columns": profile.describe_numeric,
        "text_columns": profile.describe_text,
        "duplicates": profile.duplicate_rows,
        "correlations": profile.correlation_matrix,
        "sales_histograms": sales_histograms,
        "sales_by_category": sales_by_category,
        "sales_by_outlet": sales_by_outlet_attribute,
    }

    def write_analysis(name: str) -> DataFrame:
        return draft.replace(name, analyses[name](history))

    tables = run_parallel_or_raise(
        draft.store.spark, {name: partial(write_analysis, name) for name in analyses}
    )
    return draft.replace_all(
        {
            "missing_values": profile.null_profile(tables["columns"]),
            "headline": _build_summary(history, tables),
        }
    )["headline"]


def _build_summary(history: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the summary row, reusing metrics from the EDA tables where available."""

    def null_pct_expr(expr: str) -> str:
        return rounded_ratio(f"100 * count_if({expr} IS NULL)", "count(*)", 2)

    summary = combine_single_rows(
        [
            history.agg(
                *aliased_columns(
                    row_count="count(*)",
                    column_count=str(len(history.columns)),
                    weight_missing_pct=null_pct_expr(finite_or_null("item_weight")),
                    size_missing_pct=null_pct_expr(non_blank_or_null("outlet_size")),
                    zero_visibility_rows="count_if(item_visibility = 0)",
                    sales_skewness=sample_skewness(_FINITE_SALES),
                )
            ),
            tables["duplicates"].selectExpr("duplicate_count AS duplicate_rows"),
            tables["text_columns"]
            .where("column_name = 'item_fat_content'")
            .selectExpr("distinct_count AS fat_labels"),
            tables["numeric_columns"]
            .where(f"column_name = {literal(SALES_COLUMN)}")
            .selectExpr("mean_value AS sales_mean", "median_value AS sales_median"),
            tables["sales_by_category"]
            .where("n_items > 0")
            .agg(
                *aliased_columns(
                    top_category=mode_from_counts("item_type", "total_sales")
                )
            ),
            tables["correlations"]
            .where(f"column_a = 'item_mrp' AND column_b = {literal(SALES_COLUMN)}")
            .selectExpr("correlation AS price_sales_correlation"),
        ]
    )
    return summary.select(
        "row_count",
        "column_count",
        "duplicate_rows",
        "weight_missing_pct",
        "size_missing_pct",
        "fat_labels",
        "zero_visibility_rows",
        "sales_mean",
        "sales_median",
        "sales_skewness",
        "top_category",
        "price_sales_correlation",
    )
