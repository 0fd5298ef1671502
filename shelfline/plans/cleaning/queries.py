"""Entry points for cleaning. Those that write output use the given warehouse directory, or a new one by default."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.joins import Lookup
from shelfline.plans.cleaning import reports
from shelfline.plans.cleaning.gate import clean_and_publish, gate_report
from shelfline.plans.cleaning.repairs import (
    SIZE_REPAIR,
    VISIBILITY_REPAIR,
    WEIGHT_REPAIR,
    Cleaner,
    Repair,
    approximate_median_weights,
)
from shelfline.session import run_parallel_or_raise
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def clean_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the cleaned catalogue, overwriting the clean table only if the quality gate passes."""
    return clean_and_publish(
        read_table(spark, data_dir, "raw_sales"), open_store(spark, warehouse, "clean")
    ).rows


def clean_quality_gate(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Clean the catalogue and the sales extract, publish each one that passes, and report every check."""
    store_names = {"raw_sales": "clean", "sales_history": "clean_history"}
    jobs = {
        source: partial(
            clean_and_publish,
            read_table(spark, data_dir, source),
            open_store(spark, warehouse, store_name),
        )
        for source, store_name in store_names.items()
    }
    return gate_report(spark, run_parallel_or_raise(spark, jobs))


def impute_weight_median(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the sales extract with missing weights imputed by category median, and return a per-category report."""
    history = read_table(spark, data_dir, "sales_history")
    return reports.weight_report(
        history, _write_repaired("sales_history", history, WEIGHT_REPAIR, warehouse)
    )


def impute_size_mode(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the sales extract with missing sizes imputed by each outlet type's mode, and return a per-type report."""
    history = read_table(spark, data_dir, "sales_history")
    return reports.size_report(
        history, _write_repaired("sales_history", history, SIZE_REPAIR, warehouse)
    )


def impute_visibility_mean(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the sales extract with zero visibility replaced by the category mean, and report the effect."""
    history = read_table(spark, data_dir, "sales_history")
    return reports.visibility_report(
        history, _write_repaired("sales_history", history, VISIBILITY_REPAIR, warehouse)
    )


def approx_weight_imputation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the catalogue with missing weights imputed by an approximate median, computed in a single pass."""
    raw = read_table(spark, data_dir, "raw_sales")
    medians = _write_repaired(
        "raw_sales",
        raw,
        replace(WEIGHT_REPAIR, statistic=approximate_median_weights),
        warehouse,
    )
    report = reports.weight_report(raw.where("item_type IS NOT NULL"), medians)
    return report.selectExpr(
        "item_type", "known_rows", "median_weight AS fill_weight", "filled_rows"
    )


def weight_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputed weights with those that other outlets report for the same items, per category."""
    raw = read_table(spark, data_dir, "raw_sales")
    return reports.weight_fill_accuracy(raw, WEIGHT_REPAIR.learn(raw))


def fat_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spelling of the fat label in the sales extract and flag whether it normalises to a valid label."""
    return reports.fat_label_counts(read_table(spark, data_dir, "sales_history"))


def repairs_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each outlet's data needs repair."""
    raw = read_table(spark, data_dir, "raw_sales")
    return reports.repairs_by_outlet(
        raw, Cleaner.learn(raw, (WEIGHT_REPAIR, VISIBILITY_REPAIR))
    )


def _write_repaired(
    source: str, rows: DataFrame, repair: Repair, warehouse: str | None
) -> Lookup:
    """Write the rows with one column repaired, and return the fill values that were used."""
    fill_values = repair.learn(rows)
    store = open_store(rows.sparkSession, warehouse, "imputed")
    store.publish(f"{source}_{repair.column}_filled", repair.apply(rows, fill_values))
    return fill_values
