"""Incremental warehouse updates between full refreshes."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.sql import aliased_columns
from shelfline.plans.changes.merge import merge_into_facts
from shelfline.plans.dashboard.metrics import outlet_group_totals
from shelfline.plans.dashboard.serving import OUTLET_GROUPS_TABLE, refresh_dashboard
from shelfline.plans.marts.build import read_stored_models
from shelfline.plans.marts.star import StoredStarSchema
from shelfline.plans.merchandising.rankings import top_items_per_outlet
from shelfline.plans.quality.model_tests import (
    TEST_REPORT_TABLE,
    ModelTestRun,
    run_model_tests,
)
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import open_store


def update_warehouse(
    changes: DataFrame, warehouse: str, retest: bool = True
) -> ModelTestRun | None:
    """Merge a batch of changes into the stored facts, refresh the dashboard, and optionally run the model tests.

    The test report is stored, and test failures do not abort the update. Each step publishes its store atomically
    and is idempotent, so an interrupted update can be rerun.
    """
    spark = changes.sparkSession
    marts, dashboard, reports = (
        open_store(spark, warehouse, name) for name in ("marts", "dashboard", "reports")
    )
    with scratch_scope():
        merge_into_facts(changes, marts)
        refresh_dashboard(marts.snapshot(), dashboard)
    if not retest:
        return None
    test_run = run_model_tests(read_stored_models(spark, warehouse))
    reports.publish(TEST_REPORT_TABLE, test_run.results)
    return test_run


def served_tiers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise the served data per price tier: fact count, changed fact count, dashboard metrics and number of
    listings in the outlets' top ten. Reads from snapshots, so later updates do not alter the result.
    """
    dashboard = open_store(spark, warehouse, "dashboard").snapshot()
    star = StoredStarSchema(
        open_store(spark, warehouse, "marts").snapshot(dashboard.notes["marts_version"])
    )
    # A dashboard written by an earlier release lacks these totals until its next refresh.
    totals = (
        dashboard.read(OUTLET_GROUPS_TABLE)
        if OUTLET_GROUPS_TABLE in dashboard
        else outlet_group_totals(star)
    )
    fact_counts = totals.groupBy("price_tier").agg(
        *aliased_columns(
            fact_count="coalesce(sum(fact_count), 0)",
            changed_facts="coalesce(sum(changed_facts), 0)",
        )
    )
    top_listing_counts = (
        top_items_per_outlet(star)
        .groupBy("price_tier")
        .agg(*aliased_columns(top_listings="count(*)"))
    )
    tier_metrics = fact_counts.join(
        dashboard.read("price_tier_breakdown"), "price_tier"
    )
    return tier_metrics.join(top_listing_counts, "price_tier", "left").fillna(
        0, ["top_listings"]
    )
