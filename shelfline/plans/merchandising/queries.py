"""Entry points for the merchandising analyses.

If the given warehouse has marts, the analyses read them, including merged changes. Otherwise they are computed from
the raw catalogue in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.marts.star import read_star_schema
from shelfline.plans.merchandising import assortment, formats, rankings, shelf
from shelfline.sources.tables import read_table


def shelf_price_correlation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Correlate shelf space with price, within each category and across the chain."""
    return shelf.shelf_price_correlation(read_star_schema(spark, data_dir, warehouse))


def tier_shelf_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each price tier's share of shelf space with its share of listings, per outlet."""
    return shelf.tier_shelf_index(read_star_schema(spark, data_dir, warehouse))


def misaligned_listings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find Budget items with more shelf space than the average Premium item in the same category and outlet."""
    return shelf.misaligned_listings(read_star_schema(spark, data_dir, warehouse))


def shelf_scatter_sample(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return a reproducible, weighted sample of facts for plotting, stratified by category and price tier."""
    return shelf.scatter_sample(read_star_schema(spark, data_dir, warehouse))


def shelf_rebalance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reallocate shelf shares by price, without dropping an item or changing an outlet's total space."""
    return shelf.rebalance_shelves(read_star_schema(spark, data_dir, warehouse))


def top_items_per_outlet(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each outlet's top ten items by potential."""
    return rankings.top_items_per_outlet(read_star_schema(spark, data_dir, warehouse))


def outlet_scorecard(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report each outlet's breadth and potential, benchmarked against other outlets of the same format."""
    return rankings.outlet_scorecard(read_star_schema(spark, data_dir, warehouse))


def item_abc_classes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank items by chain-wide potential and classify them as A, B or C by cumulative share."""
    return rankings.abc_classes(read_star_schema(spark, data_dir, warehouse))


def potential_cube(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate potential and distinct items by category, price tier, format and city tier, with all subtotals."""
    return rankings.potential_cube(read_star_schema(spark, data_dir, warehouse))


def format_potential_drivers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Decompose each format's gap to the chain's potential per outlet into breadth, mix, price and shelf effects."""
    return formats.potential_drivers(read_star_schema(spark, data_dir, warehouse))


def potential_vs_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Correlate listing potential with recorded sales for each format."""
    history = read_table(spark, data_dir, "sales_history")
    return rankings.potential_vs_sales(
        read_star_schema(spark, data_dir, warehouse), history
    )


def assortment_gaps(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find items missing from an outlet but listed by at least half of its peer group."""
    return assortment.assortment_gaps(read_star_schema(spark, data_dir, warehouse))


def similar_outlets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find pairs of outlets with similar assortments, which could share a shelf plan."""
    return assortment.similar_outlets(read_star_schema(spark, data_dir, warehouse))
