"""Precompute and publish the dashboard tables, so that loading the dashboard requires no computation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfline.functions.sql import literal, aliased_columns
from shelfline.operators.rows import union_all
from shelfline.plans.dashboard import insights, metrics, views
from shelfline.plans.marts.star import StoredStarSchema
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Snapshot, Store

# Exact totals by category and price tier, shared by four of the datasets.
SEGMENTS_TABLE = "segment_totals"
# Exact totals by outlet group and price tier, shared by two datasets and all fact counts.
OUTLET_GROUPS_TABLE = "outlet_group_totals"


def refresh_dashboard(marts: Snapshot, store: Store) -> dict[str, DataFrame]:
    """Compute the seven datasets from a snapshot of the marts and publish them as a single version."""
    star = StoredStarSchema(marts)
    with scratch_scope(), store.update(from_scratch=True) as draft:
        draft.notes["marts_version"] = marts.version
        outlet_groups, stats = draft.replace_and_measure(
            OUTLET_GROUPS_TABLE,
            metrics.outlet_group_totals(star),
            fact_count="coalesce(sum(fact_count), 0)",
        )
        segmented_facts = metrics.segmented_facts(star, stats["fact_count"])
        segments = draft.replace(
            SEGMENTS_TABLE, metrics.segment_totals(star, segmented=segmented_facts)
        )
        return draft.replace_all(
            {
                "executive_kpis": metrics.executive_kpis(star, segments),
                "price_tier_breakdown": metrics.price_tier_breakdown(segments),
                "shelf_by_category": metrics.shelf_by_category(segments),
                "shelf_scatter": metrics.shelf_scatter(star, segmented_facts),
                "outlet_profile": metrics.outlet_profile(star, outlet_groups),
                "revenue_by_category": metrics.revenue_by_category(segments),
                "tier_by_outlet": metrics.tier_by_outlet(star, outlet_groups),
            }
        )


def build_chart_tables(dashboard: Snapshot) -> dict[str, DataFrame]:
    """Build the chart tables and findings from a dashboard snapshot without reading the marts."""
    segments, outlets, revenue = map(
        dashboard.read, (SEGMENTS_TABLE, "outlet_profile", "revenue_by_category")
    )
    findings = insights.compute_findings(segments, outlets)
    return {
        "outlet_type_totals": views.outlet_type_totals(outlets),
        "tier_outlet_pivot": views.tier_outlet_pivot(dashboard.read("tier_by_outlet")),
        "top_ten_categories": views.top_categories(revenue),
        "top_category_segments": views.top_category_segments(revenue),
        "category_efficiency": metrics.category_efficiency(segments),
        "tier_sku_share": views.tier_sku_share(dashboard.read("price_tier_breakdown")),
        "dashboard_insights": findings,
        "insight_sentences": insights.format_findings(findings),
    }


def publish_insights(findings: DataFrame, store: Store) -> DataFrame:
    """Publish the findings and their four summary sentences in one version, and return the stored findings."""
    with store.update() as draft:
        stored_findings = draft.replace("insights", findings)
        draft.replace("insight_sentences", insights.format_findings(stored_findings))
    return stored_findings


def build_refresh_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and its potential and shelf totals, for comparison between refreshes."""
    return union_all([_summarize_dataset(name, df) for name, df in datasets.items()])


def _summarize_dataset(name: str, df: DataFrame) -> DataFrame:
    potential_col = next(
        (
            column
            for column in ("total_potential", "revenue_potential")
            if column in df.columns
        ),
        None,
    )
    return df.agg(
        *aliased_columns(
            dataset=literal(name),
            row_count="count(*)",
            potential_total=(
                f"sum({potential_col})" if potential_col else "double(NULL)"
            ),
            shelf_total=(
                "double(sum(cast(avg_shelf AS decimal(18, 4))))"
                if "avg_shelf" in df.columns
                else "double(NULL)"
            ),
        )
    )
