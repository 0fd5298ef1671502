"""Estimate catalogue breadth (distinct items) from sketches, appended incrementally without rescanning old rows."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS
from shelfline.functions.sql import key_hash, literal, aliased_columns, stack_expr
from shelfline.functions.statistics import distinct_sketch
from shelfline.operators.rows import append_null_row
from shelfline.sources.store import Store

SKETCH_TABLE = "breadth_sketches"
SCOPES = ("outlet_identifier", "outlet_type", "outlet_location_type")
# Exact up to 16,384 distinct items, with a standard error of 0.8 percent above that.
HLL_PRECISION = 14


def append_sketches(df: DataFrame, store: Store, from_scratch: bool = False) -> None:
    """Aggregate new catalogue rows into per-outlet row counts and item sketches, and append them to the store."""
    sketches = (
        df.where(HAS_IDENTIFIERS)
        .groupBy(*aliased_columns(key_hash=key_hash(SCOPES)), *SCOPES)
        .agg(
            *aliased_columns(
                row_count="count(*)",
                items=distinct_sketch("item_identifier", HLL_PRECISION),
            )
        )
    )
    with store.update(from_scratch) as draft:
        draft.append(SKETCH_TABLE, sketches.drop("key_hash"))


def estimate_breadth(store: Store) -> DataFrame:
    """Return row counts and approximate distinct item counts per outlet, outlet type and city tier, and overall."""
    scopes = [{"scope": literal(column), "label": column} for column in SCOPES]
    unpivoted = append_null_row(store.read(SKETCH_TABLE)).selectExpr(
        "row_count",
        "items",
        stack_expr([*scopes, {"scope": "'chain'", "label": "'all'"}]),
    )
    return (
        unpivoted.where("label IS NOT NULL")
        .groupBy("scope", "label")
        .agg(
            *aliased_columns(
                row_count="coalesce(sum(row_count), 0)",
                breadth=f"coalesce(theta_sketch_estimate(theta_union_agg(items, {HLL_PRECISION})), 0)",
            )
        )
    )
