"""Entry points that stream all available `listing_changes` data and return the result table.

When rerun with the same warehouse directory, they resume from their checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.cleaning.repairs import Cleaner
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table, get_table_path
from shelfline.streaming import changes
from shelfline.streaming.runner import Pace, read_changes


def stream_clean_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return deduplicated upserts, cleaned using the existing catalogue's statistics."""
    cleaner = Cleaner.learn(read_table(spark, data_dir, "raw_sales"))
    store = open_store(spark, warehouse, "clean_changes")
    changes.start_cleaning(
        _read_change_stream(spark, data_dir), cleaner, store
    ).awaitTermination()
    return changes.read_result_table(store, changes.CLEAN_CHANGES_TABLE)


def stream_tier_potential(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return active listing counts and revenue potential by outlet tier and price tier."""
    store = open_store(spark, warehouse, "tier_totals")
    changes.start_tier_totals(
        _read_change_stream(spark, data_dir), store
    ).awaitTermination()
    return changes.read_result_table(store, changes.TIER_TOTALS_TABLE)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily counts of late, duplicate and invalid changes."""
    store = open_store(spark, warehouse, "change_quality")
    changes.start_quality_monitor(
        _read_change_stream(spark, data_dir), store
    ).awaitTermination()
    return changes.read_result_table(store, changes.DAILY_QUALITY_TABLE)


def stream_tier_crossings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return an alert for each price change that moved a listing into a different price tier."""
    store = open_store(spark, warehouse, "alerts")
    changes.start_crossing_alerts(
        _read_change_stream(spark, data_dir), store
    ).awaitTermination()
    return changes.read_result_table(store, changes.CROSSINGS_TABLE)


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, get_table_path(data_dir, "listing_changes"), Pace())
