"""The five data quality checks that cleaned data must pass before it is published."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import FAT_LABELS
from shelfline.functions.sql import literal, literals, aliased_columns
from shelfline.operators.rows import combine_single_rows
from shelfline.plans.cleaning.repairs import Cleaner
from shelfline.sources.store import Store
from shelfline.sources.tables import create_small_df

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_sales"
REPORT_SCHEMA = "source_table string, check_name string, violations bigint, passed boolean, publishable boolean"


@dataclass(frozen=True)
class QualityGateResult:
    """The cleaned rows (read back from the clean table if published) and the violation count for each check."""

    rows: DataFrame
    violations: Mapping[str, int]

    @property
    def failures(self) -> dict[str, int]:
        return {check: count for check, count in self.violations.items() if count}

    @property
    def passed(self) -> bool:
        return not self.failures


def count_violations(raw: DataFrame, cleaned: DataFrame) -> dict[str, int]:
    """Run all five checks in one pass over the cleaned rows."""
    invalid_label_expr = f"count_if(item_fat_content IS NULL OR item_fat_content NOT IN ({literals(FAT_LABELS)}))"
    unused_label_exprs = [
        f"int(count_if(item_fat_content = {literal(label)}) = 0)"
        for label in FAT_LABELS
    ]
    cleaned_counts = cleaned.agg(
        *aliased_columns(
            fat_values=" + ".join([invalid_label_expr, *unused_label_exprs]),
            weight_filled="count_if(item_weight IS NULL)",
            size_filled="count_if(outlet_size IS NULL)",
            no_zero_visibility="count_if(item_visibility = 0)",
            cleaned_rows="count(*)",
        )
    )
    counts = (
        combine_single_rows(
            [cleaned_counts, raw.agg(*aliased_columns(raw_rows="count(*)"))]
        )
        .collect()[0]
        .asDict()
    )
    row_count_diff = abs(counts.pop("raw_rows") - counts.pop("cleaned_rows"))
    return {**counts, "row_count": row_count_diff}


def clean_and_publish(
    raw: DataFrame, store: Store, table: str = CLEAN_TABLE
) -> QualityGateResult:
    """Clean the rows and, only if every check passes, overwrite the table and its fill values."""
    cleaner = Cleaner.learn(raw)
    cleaned = cleaner.clean(raw)
    result = QualityGateResult(cleaned, count_violations(raw, cleaned))
    if not result.passed:
        log.warning(
            "%s was not published. Violations by check: %s", table, result.failures
        )
        return result
    with store.update() as transaction:
        return QualityGateResult(
            transaction.replace_all({table: cleaned, **cleaner.tables})[table],
            result.violations,
        )


def gate_report(
    spark: SparkSession, results: Mapping[str, QualityGateResult]
) -> DataFrame:
    """Build a report with one row per source table and check."""
    records = [
        {
            "source_table": source,
            "check_name": check,
            "violations": count,
            "passed": count == 0,
            "publishable": result.passed,
        }
        for source, result in results.items()
        for check, count in result.violations.items()
    ]
    return create_small_df(spark, records, REPORT_SCHEMA)
