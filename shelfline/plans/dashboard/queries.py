"""Entry points for the dashboard's metrics.

If the given warehouse has marts, queries read them, including any merged changes. Otherwise metrics are computed from
the raw catalogue in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.dashboard import insights, metrics, serving, views
from shelfline.plans.marts.build import get_or_build_marts
from shelfline.plans.marts.star import read_star_schema
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import open_store


def executive_kpis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return item, outlet and category counts, total potential, and the Premium and Budget shares of listings."""
    star = read_star_schema(spark, data_dir, warehouse)
    return metrics.executive_kpis(star, metrics.segment_totals(star))


def approx_executive_kpis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the executive KPIs with approximate distinct counts. Potential and shares remain exact."""
    return metrics.approximate_kpis(read_star_schema(spark, data_dir, warehouse))


def price_tier_breakdown(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return item count, potential and mean price for each price tier."""
    return metrics.price_tier_breakdown(
        metrics.segment_totals(
            read_star_schema(spark, data_dir, warehouse), "price_tier"
        )
    )


def shelf_by_category(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return mean shelf fraction, mean price, item count and potential for each category."""
    return metrics.shelf_by_category(
        metrics.segment_totals(
            read_star_schema(spark, data_dir, warehouse), "item_category"
        )
    )


def shelf_scatter(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return mean shelf fraction for each category, price and tier."""
    return metrics.shelf_scatter(read_star_schema(spark, data_dir, warehouse))


def outlet_profile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return mean price, distinct item count, potential and mean shelf fraction per outlet type, city tier and size."""
    return metrics.outlet_profile(read_star_schema(spark, data_dir, warehouse))


def revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return potential for each category and price tier."""
    return metrics.revenue_by_category(
        metrics.segment_totals(read_star_schema(spark, data_dir, warehouse))
    )


def tier_by_outlet(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return potential for each city tier and price tier."""
    return metrics.tier_by_outlet(read_star_schema(spark, data_dir, warehouse))


def outlet_type_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return potential for each outlet type, summed from the rounded values in the outlet profile."""
    return views.outlet_type_totals(outlet_profile(spark, data_dir, warehouse))


def tier_outlet_pivot(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Pivot potential with city tiers as rows and price tiers as columns."""
    return views.tier_outlet_pivot(tier_by_outlet(spark, data_dir, warehouse))


def top_ten_categories(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the ten categories with the highest potential."""
    return views.top_categories(revenue_by_category(spark, data_dir, warehouse))


def top_category_segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Break down the potential of the top ten categories by price tier."""
    return views.top_category_segments(revenue_by_category(spark, data_dir, warehouse))


def category_efficiency(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return potential per item for each category, to identify those with high potential from few items."""
    return metrics.category_efficiency(
        metrics.segment_totals(read_star_schema(spark, data_dir, warehouse))
    )


def tier_sku_share(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each price tier's share of the distinct items."""
    return views.tier_sku_share(
        views.items_per_tier(read_star_schema(spark, data_dir, warehouse))
    )


@scratch_scope()
def dashboard_insights(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the top tier, outlet group and categories, and store the same findings as four sentences."""
    return serving.publish_insights(
        _compute_findings(spark, data_dir, warehouse),
        open_store(spark, warehouse, "insights"),
    )


def insight_sentences(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the dashboard's four findings as sentences."""
    return insights.format_findings(_compute_findings(spark, data_dir, warehouse))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the seven stored datasets from the marts and report on each. The marts are built only if missing."""
    marts = get_or_build_marts(spark, data_dir, warehouse)
    datasets = serving.refresh_dashboard(
        marts.snapshot(), open_store(spark, warehouse, "dashboard")
    )
    return serving.build_refresh_report(datasets)


def _compute_findings(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    star = read_star_schema(spark, data_dir, warehouse)
    return insights.compute_findings(
        metrics.segment_totals(star), metrics.outlet_profile(star)
    )
