"""The four star schema models, each defined as a DataFrame transformation.

The source may contain conflicting rows for an item, outlet or listing. Each model deduplicates by keeping
the first row in a fixed sort order, so rebuilds are deterministic regardless of input order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.catalogue import AS_OF_YEAR
from shelfline.functions import retail
from shelfline.functions.sql import with_columns
from shelfline.operators.joins import null_safe_join
from shelfline.operators.rows import min_numeric_row_per_group, min_row_per_group
from shelfline.sources.buckets import BUCKET_PART_COLUMN, Buckets

STAGING_VIEW = "stg_sales"
MART_TABLES = ("dim_product", "dim_outlet", "fact_sales")

FACT_GRAIN = ("item_id", "outlet_id")
IS_LISTING = "item_id IS NOT NULL AND outlet_id IS NOT NULL"
POTENTIAL = "weighted_revenue_potential"

# Sort columns for deduplicating items, outlets and listings, in priority order.
PRODUCT_ORDER = ("item_mrp", "item_category", "fat_content", "item_weight_kg")
OUTLET_ORDER = (
    "outlet_type",
    "outlet_tier",
    "outlet_size",
    "outlet_year_opened",
    "outlet_age_years",
)
FACT_MEASURES = ("item_mrp", "item_shelf_fraction", "item_weight_kg")
# Revenue potential depends only on the first two measures.
POTENTIAL_FACTORS = FACT_MEASURES[:2]
# Columns that the fact table looks up from each dimension.
PRODUCT_LOOKUP_COLUMNS = ("product_key", "price_tier")
OUTLET_LOOKUP_COLUMNS = ("outlet_key", "outlet_type_rank")


def stg_sales(
    clean_df: DataFrame, as_of_year: int = AS_OF_YEAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage clean rows with business names, decimal measures and outlet age, passing through the `keep` columns."""
    return clean_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in staging_columns(as_of_year).items()),
        *keep,
    )


def staging_columns(as_of_year: int) -> dict[str, str]:
    """Map each staging view column to its SQL expression over the clean table."""
    return {
        "item_id": "item_identifier",
        "outlet_id": "outlet_identifier",
        "item_category": "item_type",
        "fat_content": "item_fat_content",
        "item_weight_kg": retail.round_weight("item_weight"),
        "item_shelf_fraction": retail.round_shelf_fraction("item_visibility"),
        "item_mrp": retail.round_price("item_mrp"),
        "outlet_type": "outlet_type",
        "outlet_size": "outlet_size",
        "outlet_tier": "outlet_location_type",
        "outlet_year_opened": "outlet_establishment_year",
        "outlet_age_years": f"try_subtract({int(as_of_year)}, outlet_establishment_year)",
    }


def dim_product(
    staged_df: DataFrame, order_by: Sequence[str] = PRODUCT_ORDER
) -> DataFrame:
    """Return one row per item, taken from its cheapest listing. A shorter `order_by` omits the trailing columns."""
    return min_row_per_group(
        staged_df, ["item_id"], order_by, varying="item_mrp"
    ).selectExpr(
        f"{retail.surrogate_key('item_id')} AS product_key",
        "item_id",
        *(column for column in order_by if column != "item_mrp"),
        "item_mrp",
        f"{retail.price_tier('item_mrp')} AS price_tier",
    )


def dim_outlet(staged_df: DataFrame) -> DataFrame:
    """Return one row per outlet."""
    return min_row_per_group(
        staged_df, ["outlet_id"], OUTLET_ORDER, varying="outlet_year_opened"
    ).selectExpr(
        f"{retail.surrogate_key('outlet_id')} AS outlet_key",
        "outlet_id",
        "outlet_type",
        "outlet_size",
        "outlet_tier",
        "outlet_year_opened",
        "outlet_age_years",
        f"{retail.outlet_type_rank('outlet_type')} AS outlet_type_rank",
    )


def listings(
    staged_df: DataFrame, measures: Sequence[str] = FACT_MEASURES
) -> DataFrame:
    """Deduplicate by item and outlet, keeping the first row ordered by `measures`, and add revenue potential."""
    return with_potential(
        min_numeric_row_per_group(staged_df.where(IS_LISTING), FACT_GRAIN, measures)
    )


def with_potential(rows: DataFrame) -> DataFrame:
    """Add the revenue potential column to staged rows."""
    return with_columns(
        rows, **{POTENTIAL: retail.revenue_potential("item_mrp", "item_shelf_fraction")}
    )


def with_dimension_keys(
    rows: DataFrame, products: DataFrame, outlets: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows by joining listings to the dimensions for surrogate keys, price tier and outlet type rank."""
    return _build_fact_rows(_join_product_dimension(rows, products), outlets, keep)


def fact_sales(
    staged_df: DataFrame,
    products: DataFrame,
    outlets: DataFrame,
    buckets: Buckets | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per listing. The price tier comes from the item and may not match the listing's own price.

    With `buckets`, a single shuffle both colocates a listing's rows and partitions them by bucket. The fact and
    outlet keys are long and compress poorly, so they are added after the shuffle. The sort-merge join keeps an item's
    facts adjacent, so the product key compresses well. The number of tasks scales with the staged row count, which
    is computed unless `row_count` is given.
    """
    if buckets is None:
        return with_dimension_keys(listings(staged_df), products, outlets)
    joined_df = _join_product_dimension(
        staged_df.where(IS_LISTING).select(*FACT_GRAIN, *FACT_MEASURES),
        products.hint("merge"),
    )
    partitioned_df = buckets.deal(
        joined_df, staged_df.count() if row_count is None else row_count
    )
    deduplicated_df = min_numeric_row_per_group(
        partitioned_df,
        [BUCKET_PART_COLUMN, *FACT_GRAIN, *PRODUCT_LOOKUP_COLUMNS],
        FACT_MEASURES,
    )
    return _build_fact_rows(with_potential(deduplicated_df), outlets)


def _join_product_dimension(rows: DataFrame, products: DataFrame) -> DataFrame:
    return null_safe_join(
        rows, products.select("item_id", *PRODUCT_LOOKUP_COLUMNS), ["item_id"]
    )


def _build_fact_rows(
    rows: DataFrame, outlets: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return null_safe_join(
        rows, outlets.select("outlet_id", *OUTLET_LOOKUP_COLUMNS), ["outlet_id"]
    ).selectExpr(
        f"{retail.surrogate_key(*FACT_GRAIN)} AS fact_key",
        "product_key",
        "outlet_key",
        *FACT_GRAIN,
        "price_tier",
        "outlet_type_rank",
        *FACT_MEASURES,
        POTENTIAL,
        *keep,
    )
