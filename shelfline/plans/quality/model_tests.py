"""The 52 data quality tests declared on the staging view and the marts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfline.catalogue import CITY_TIERS, FAT_LABELS, OUTLET_TYPES, PRICE_TIERS
from shelfline.plans.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from shelfline.sources.tables import create_small_df

log = logging.getLogger(__name__)

TEST_REPORT_TABLE = "test_report"

REQUIRED_COLUMNS = {
    "stg_sales": (
        "item_id",
        "outlet_id",
        "item_category",
        "fat_content",
        "item_weight_kg",
        "item_shelf_fraction",
        "item_mrp",
        "outlet_type",
        "outlet_size",
        "outlet_tier",
        "outlet_year_opened",
        "outlet_age_years",
    ),
    "dim_product": (
        "product_key",
        "item_id",
        "item_category",
        "fat_content",
        "item_mrp",
        "price_tier",
    ),
    "dim_outlet": (
        "outlet_key",
        "outlet_id",
        "outlet_type",
        "outlet_tier",
        "outlet_year_opened",
        "outlet_age_years",
        "outlet_type_rank",
    ),
    "fact_sales": (
        "fact_key",
        "product_key",
        "outlet_key",
        "item_id",
        "outlet_id",
        "price_tier",
        "outlet_type_rank",
        "item_mrp",
        "item_shelf_fraction",
        "item_weight_kg",
        "weighted_revenue_potential",
    ),
}

MODEL_TESTS: tuple[Check, ...] = (
    *(
        NotNull(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    AcceptedValues("stg_sales", "fat_content", FAT_LABELS),
    AcceptedValues("stg_sales", "outlet_type", OUTLET_TYPES),
    AcceptedValues("stg_sales", "outlet_tier", CITY_TIERS),
    AcceptedValues("dim_product", "fat_content", FAT_LABELS),
    AcceptedValues("dim_product", "price_tier", PRICE_TIERS),
    AcceptedValues("dim_outlet", "outlet_type", OUTLET_TYPES),
    AcceptedValues("dim_outlet", "outlet_tier", CITY_TIERS),
    AcceptedValues("fact_sales", "price_tier", PRICE_TIERS),
    AcceptedValues("fact_sales", "outlet_type_rank", (1, 2, 3, 4)),
    Unique("dim_product", "product_key"),
    Unique("dim_product", "item_id"),
    Unique("dim_outlet", "outlet_key"),
    Unique("dim_outlet", "outlet_id"),
    Unique("fact_sales", "fact_key"),
    Relationship("fact_sales", "product_key", parent="dim_product"),
    Relationship("fact_sales", "outlet_key", parent="dim_outlet"),
)


@dataclass(frozen=True)
class ModelTestRun:
    """Test results, one row per test, and the names of the failed tests."""

    results: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_model_tests(models: Mapping[str, DataFrame]) -> ModelTestRun:
    """Run every declared test on the four models, keyed by name. The models are not modified."""
    results_df = run_checks(models, MODEL_TESTS)
    records = [row.asDict() for row in results_df.collect()]
    failed_tests = tuple(
        f"{record['test_name']}({record['model']}.{record['column_name']})"
        for record in records
        if not record["passed"]
    )
    if failed_tests:
        log.warning(
            "%d of %d model tests failed: %s",
            len(failed_tests),
            len(records),
            ", ".join(failed_tests),
        )
    else:
        log.info("All %d model tests passed", len(records))
    return ModelTestRun(
        create_small_df(results_df.sparkSession, records, results_df.schema),
        failed_tests,
    )
