"""Entry points for catalogue changes.

Merges are applied to the existing tables in the given warehouse directory. If it has none yet, or no directory
is given, they start from the catalogue in the data directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.functions.sql import literal
from shelfline.operators.rows import union_all
from shelfline.plans.changes import bridge, history, merge, trend, upkeep
from shelfline.plans.dashboard.serving import refresh_dashboard
from shelfline.plans.marts.build import build_from_raw, get_or_build_marts
from shelfline.plans.marts.models import FACT_GRAIN, POTENTIAL
from shelfline.sources.scratch import create_scratch_folder, scratch_scope
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table

FIRST_UPDATE_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def merge_listing_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the changes into the stored raw table, and return it with the change_id that last wrote each row."""
    changes = read_table(spark, data_dir, "listing_changes")
    raw = read_table(spark, data_dir, "raw_sales")
    merged = merge.merge_into_raw(
        changes, open_store(spark, warehouse, "raw"), initial=raw
    )
    return merged.select(*CATALOGUE_COLUMNS, "change_id")


def incremental_fact_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the changes into the stored fact table, and return its main columns."""
    changes = read_table(spark, data_dir, "listing_changes")
    merged = merge.merge_into_facts(
        changes, get_or_build_marts(spark, data_dir, warehouse)
    )
    return merged.select(
        *FACT_GRAIN,
        "price_tier",
        "item_mrp",
        "item_shelf_fraction",
        POTENTIAL,
        "change_id",
    )


def incremental_refresh_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut_off: datetime = FIRST_UPDATE_CUTOFF,
) -> DataFrame:
    """Rebuild the marts, apply the changes in two batches split by send time at `cut_off`, and report each stage."""
    warehouse = warehouse or create_scratch_folder(spark, "warehouse")
    changes = read_table(spark, data_dir, "listing_changes")
    marts = open_store(spark, warehouse, "marts")
    build_from_raw(read_table(spark, data_dir, "raw_sales"), marts)
    refresh_dashboard(marts.snapshot(), open_store(spark, warehouse, "dashboard"))
    tiers_by_stage = {"built": upkeep.served_tiers(spark, warehouse)}
    upkeep.update_warehouse(
        changes.where(changes.sent_at < cut_off), warehouse, retest=False
    )
    tiers_by_stage["first_update"] = upkeep.served_tiers(spark, warehouse)
    upkeep.update_warehouse(changes.where(changes.sent_at >= cut_off), warehouse)
    tiers_by_stage["second_update"] = upkeep.served_tiers(spark, warehouse)
    return union_all(
        [
            tiers.selectExpr(f"{literal(stage)} AS stage", "*")
            for stage, tiers in tiers_by_stage.items()
        ]
    )


@scratch_scope()
def listing_price_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return each listing's price validity periods, which a full refresh does not preserve."""
    periods = history.price_periods(read_table(spark, data_dir, "listing_changes"))
    return open_store(spark, warehouse, "history").publish("price_periods", periods)


def potential_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain's active listings and total potential at the end of each day with a listing change."""
    raw = read_table(spark, data_dir, "raw_sales")
    changes = read_table(spark, data_dir, "listing_changes")
    return trend.potential_by_day(raw, changes)


def potential_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each outlet's change in potential to added and removed listings, price, shelf share and missing values."""
    raw = read_table(spark, data_dir, "raw_sales")
    changes = read_table(spark, data_dir, "listing_changes")
    return bridge.potential_bridge(raw, changes)
