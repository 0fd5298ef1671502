"""Full refresh pipeline, from a folder of CSV files to tested marts and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import AS_OF_YEAR
from shelfline.plans.cleaning.gate import clean_and_publish, gate_report
from shelfline.plans.dashboard import metrics
from shelfline.plans.loading.ingest import (
    RAW_TABLE,
    load_delivery,
    read_stored_catalogue,
)
from shelfline.plans.marts.build import build_from_clean_table
from shelfline.plans.marts.star import StoredStarSchema
from shelfline.plans.quality.model_tests import TEST_REPORT_TABLE, run_model_tests
from shelfline.session import run_parallel_or_raise
from shelfline.sources.delivery import scan_delivery
from shelfline.sources.store import open_store
from shelfline.sources.tables import create_small_df

SUMMARY_SCHEMA = (
    "loaded_rows bigint, rejected_rows bigint, gate_passed boolean, fact_rows bigint, failed_tests bigint, "
    "total_skus bigint, total_outlets bigint, total_potential double, pct_premium double, pct_budget double, "
    "total_categories bigint"
)


def full_refresh(
    spark: SparkSession, input_folder: str, warehouse: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Load, clean and validate the data, build and test the marts, and compute KPIs. Return one summary row.

    Rejected lines and failed model tests are reported but do not stop the run. A failed quality gate ends the run
    and leaves the clean table and marts unchanged. Each stage publishes its store atomically, so an interrupted
    run is safe to rerun.
    """
    raw_store, clean_store, marts_store, report_store = (
        open_store(spark, warehouse, name)
        for name in ("raw", "clean", "marts", "reports")
    )
    load_totals = load_delivery(scan_delivery(spark, input_folder), raw_store)
    gate_result = clean_and_publish(read_stored_catalogue(raw_store), clean_store)
    summary = {
        "loaded_rows": load_totals.loaded_rows,
        "rejected_rows": load_totals.rejected_rows,
        "gate_passed": gate_result.passed,
    }
    report_tables = {"gate_report": gate_report(spark, {RAW_TABLE: gate_result})}

    if gate_result.passed:
        models = build_from_clean_table(marts_store, as_of_year)
        star = StoredStarSchema(marts_store.snapshot())
        results = run_parallel_or_raise(
            spark,
            {
                "tests": lambda: run_model_tests(models),
                "kpis": lambda: metrics.executive_kpis(
                    star, metrics.segment_totals(star)
                )
                .collect()[0]
                .asDict(),
                "fact_rows": star.facts.count,
            },
        )
        summary |= {
            "fact_rows": results["fact_rows"],
            "failed_tests": len(results["tests"].failed),
            **results["kpis"],
        }
        report_tables[TEST_REPORT_TABLE] = results["tests"].results

    report_tables["run_summary"] = create_small_df(spark, [summary], SUMMARY_SCHEMA)
    with report_store.update(from_scratch=True) as draft:
        return draft.replace_all(report_tables)["run_summary"]
