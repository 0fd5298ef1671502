"""Data quality entry points. Queries that write use the given warehouse directory, or a temporary one."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.plans.cleaning.repairs import clean
from shelfline.plans.marts.build import (
    build_marts,
    get_marts_snapshot,
    read_stored_models,
)
from shelfline.plans.quality import audits, suspects
from shelfline.plans.quality.checks import find_failing_values
from shelfline.plans.quality.model_tests import MODEL_TESTS, run_model_tests
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def model_tests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the 52 declared tests on the warehouse's models, or on a temporary build from the catalogue if none exist."""
    return run_model_tests(_get_or_build_models(spark, data_dir, warehouse)).results


def model_test_failures(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the values that fail each model test, with their row counts."""
    return find_failing_values(
        _get_or_build_models(spark, data_dir, warehouse), MODEL_TESTS
    )


def dq_unique_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate listings in the catalogue. An empty result means that (item, outlet) is a unique key."""
    return audits.find_duplicate_listings(read_table(spark, data_dir, "raw_sales"))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item and outlet IDs in sales history and catalogue changes that would have no matching dimension row."""
    child_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("sales_history", "listing_changes")
    }
    return audits.find_orphan_identifiers(
        read_table(spark, data_dir, "raw_sales"), child_tables
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fat labels, outlet types and city tiers in the sales extract that would fail the model tests."""
    return audits.find_invalid_labels(read_table(spark, data_dir, "sales_history"))


@scratch_scope()
def dq_quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split the cleaned sales extract into valid and quarantined rows; return the latter with their failed tests."""
    cleaned_df = clean(read_table(spark, data_dir, "sales_history"))
    quarantined_df = audits.quarantine(
        cleaned_df, open_store(spark, warehouse, "screened")
    )
    return quarantined_df.select(*CATALOGUE_COLUMNS, "failed_tests")


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting item and outlet attributes, where the dimension depends on which row deduplication keeps."""
    return audits.dimension_conflicts(read_table(spark, data_dir, "raw_sales"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identifiers and labels that differ from their most common spelling only in case or surrounding spaces."""
    return suspects.find_spelling_variants(read_table(spark, data_dir, "raw_sales"))


def suspect_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights and prices at least a factor of five from their item's median, e.g. grams entered as kilograms."""
    return suspects.find_outlier_measures(read_table(spark, data_dir, "raw_sales"))


def _get_or_build_models(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> dict[str, DataFrame]:
    if get_marts_snapshot(spark, warehouse):
        return read_stored_models(spark, warehouse)
    return build_marts(
        clean(read_table(spark, data_dir, "raw_sales")),
        open_store(spark, None, "marts"),
    )
