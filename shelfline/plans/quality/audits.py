"""Audit reports that identify the rows and values behind failing checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfline.catalogue import (
    CATALOGUE_COLUMNS,
    CITY_TIERS,
    FAT_LABELS,
    HAS_IDENTIFIERS,
    LISTING_KEY,
    OUTLET_TYPES,
)
from shelfline.functions.missing import non_blank_or_null, finite_or_null
from shelfline.functions.retail import normalise_fat_label, price_tier_from_mrp
from shelfline.functions.sql import (
    with_columns,
    key_hash,
    literal,
    aliased_columns,
    stack_expr,
)
from shelfline.functions.statistics import mode_from_counts
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.rows import union_all
from shelfline.plans.quality.checks import (
    AcceptedValues,
    NotNull,
    failed_check_labels_sql,
    any_check_fails_sql,
    find_orphan_keys,
)
from shelfline.sources.store import Store

LABEL_CHECKS = (
    AcceptedValues("clean_sales", "item_fat_content", FAT_LABELS),
    AcceptedValues("clean_sales", "outlet_type", OUTLET_TYPES),
    AcceptedValues("clean_sales", "outlet_location_type", CITY_TIERS),
)
ROW_CHECKS = (
    *(NotNull("clean_sales", column) for column in CATALOGUE_COLUMNS),
    *LABEL_CHECKS,
)


def find_duplicate_listings(raw: DataFrame) -> DataFrame:
    """Find item and outlet pairs with more than one row, and report whether those rows agree.

    Duplicates are rare, so a first pass over just the key hashes filters out the unique pairs.
    """
    hashed = with_columns(raw.where(HAS_IDENTIFIERS), pair_hash=key_hash(LISTING_KEY))
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("pair_hash").count().where("count > 1").drop("count")
    )
    versions = (
        hashed.join(duplicate_hashes, "pair_hash", "left_semi")
        .groupBy(
            *aliased_columns(
                item_id="item_identifier",
                outlet_id="outlet_identifier",
                price=finite_or_null("item_mrp"),
                visibility=finite_or_null("item_visibility"),
            )
        )
        .count()
    )
    return (
        versions.groupBy("item_id", "outlet_id")
        .agg(
            *aliased_columns(
                row_count="sum(count)",
                version_count="count(*)",
                min_mrp="min(price)",
                max_mrp="max(price)",
            )
        )
        .where("row_count > 1")
    )


def find_orphan_identifiers(
    catalogue: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find item and outlet identifiers referenced by the child tables but missing from the catalogue."""
    return union_all(
        [
            find_orphan_keys(child, catalogue, column).select(
                *aliased_columns(
                    child_table=literal(name),
                    column_name=literal(column),
                    orphan_id=column,
                    row_count="row_count",
                )
            )
            for name, child in child_tables.items()
            for column in LISTING_KEY
        ]
    )


def find_invalid_labels(df: DataFrame) -> DataFrame:
    """Find labels that fail the accepted-values checks even after cleaning, with their row and outlet counts."""
    normalised = with_columns(
        df, item_fat_content=normalise_fat_label("item_fat_content")
    )
    invalid_rows = normalised.where(
        " OR ".join(check.is_violated for check in LABEL_CHECKS)
    )
    labels = invalid_rows.selectExpr(
        "outlet_identifier",
        stack_expr(
            [
                {
                    "column_name": literal(check.column),
                    "bad_value": f"IF({check.is_violated}, {check.column}, NULL)",
                }
                for check in LABEL_CHECKS
            ]
        ),
    )
    return (
        labels.where("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            *aliased_columns(
                row_count="count(*)", outlet_count="count(DISTINCT outlet_identifier)"
            )
        )
    )


def quarantine(cleaned: DataFrame, store: Store) -> DataFrame:
    """Publish passing and failing rows as separate tables, and return the failing rows with `failed_tests`."""
    failure_condition = any_check_fails_sql(ROW_CHECKS)
    failing_rows = with_columns(
        cleaned.where(failure_condition),
        failed_tests=failed_check_labels_sql(ROW_CHECKS),
    )
    with store.update() as transaction:
        tables = transaction.replace_all(
            {
                "passed_rows": cleaned.where(f"NOT {failure_condition}"),
                "quarantined_rows": failing_rows,
            }
        )
    return tables["quarantined_rows"]


def dimension_conflicts(raw: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for the same item or outlet, and report the most frequent value."""
    item_conflicts = _find_attribute_conflicts(
        raw,
        "item",
        "item_identifier",
        {
            "item_type": "item_type",
            "item_fat_content": normalise_fat_label("item_fat_content"),
            "price_tier": price_tier_from_mrp("item_mrp"),
        },
    )
    outlet_conflicts = _find_attribute_conflicts(
        raw,
        "outlet",
        "outlet_identifier",
        {
            "outlet_type": "outlet_type",
            "outlet_location_type": "outlet_location_type",
            "outlet_size": non_blank_or_null("outlet_size"),
            "outlet_establishment_year": "outlet_establishment_year",
        },
    )
    return item_conflicts.unionByName(outlet_conflicts)


def _find_attribute_conflicts(
    df: DataFrame, entity: str, id_column: str, attributes: Mapping[str, str]
) -> DataFrame:
    variants = (
        df.where(f"{id_column} IS NOT NULL")
        .groupBy(*aliased_columns(entity_id=id_column, **attributes))
        .count()
    )
    unpivoted = variants.selectExpr(
        "entity_id",
        "count",
        stack_expr(
            [
                {"attribute": literal(attribute), "value": f"string({attribute})"}
                for attribute in attributes
            ]
        ),
    )
    counts = (
        unpivoted.where("value IS NOT NULL")
        .groupBy("entity_id", "attribute", "value")
        .agg(*aliased_columns(n="sum(count)"))
    )
    summary = counts.groupBy("entity_id", "attribute").agg(
        *aliased_columns(
            value_count="count(*)",
            top_value=mode_from_counts("value", "n"),
            other_rows="sum(n) - max(n)",
        )
    )
    return summary.where("value_count > 1").selectExpr(
        f"{literal(entity)} AS entity", "*"
    )
