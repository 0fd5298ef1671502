"""Summary findings for the dashboard's four views, as values and as sentences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.functions.numbers import format_dollars, percent
from shelfline.functions.sql import literal, aliased_columns, stack_expr
from shelfline.operators.rows import combine_single_rows
from shelfline.plans.dashboard import metrics

NO_FINDING_MESSAGE = "There is not enough data for a finding."


def compute_findings(segments: DataFrame, outlet_profile: DataFrame) -> DataFrame:
    """Return one row with the top tier, outlet group and categories, ranked by the dashboard's rounded metrics.

    Rows with a null metric or null category are excluded from the ranking. Ties are broken by the smallest key.
    """
    top_tier = _min_by_sql("-revenue_potential", ["price_tier"], ["revenue_potential"])
    budget_share = percent("sum(IF(price_tier = 'Budget', skus, 0))", "sum(skus)")
    outlet_keys = ["outlet_type", "outlet_tier", "outlet_size"]
    best_outlet = _min_by_sql(
        "-total_potential", outlet_keys, ["total_potential", "catalog_breadth"]
    )
    top_category = _min_by_sql(
        "-total_potential", ["item_category"], ["total_potential"]
    )
    return combine_single_rows(
        [
            metrics.price_tier_breakdown(segments).agg(
                *aliased_columns(
                    top_tier=f"{top_tier}.price_tier",
                    top_tier_potential=f"{top_tier}.revenue_potential",
                    budget_sku_pct=f"coalesce({budget_share}, 0D)",
                )
            ),
            outlet_profile.agg(
                *aliased_columns(
                    best_outlet_type=f"{best_outlet}.outlet_type",
                    best_outlet_tier=f"{best_outlet}.outlet_tier",
                    best_outlet_potential=f"{best_outlet}.total_potential",
                    best_outlet_breadth=f"{best_outlet}.catalog_breadth",
                )
            ),
            metrics.category_efficiency(segments).agg(
                *aliased_columns(
                    most_visible_category=f"{_min_by_sql('-avg_shelf', ['item_category'])}.item_category",
                    least_visible_category=f"{_min_by_sql('avg_shelf', ['item_category'])}.item_category",
                    leading_category=f"{top_category}.item_category",
                    leading_potential=f"{top_category}.total_potential",
                    most_efficient_category=f"{_min_by_sql('-efficiency', ['item_category'])}.item_category",
                )
            ),
        ]
    )


def format_findings(findings: DataFrame) -> DataFrame:
    """Format the result of `compute_findings` as one sentence for each of the four views."""
    sentence_exprs = {
        "price tiers": _format_finding_sql(
            "%s items hold the most potential, %s, while Budget items make up %s%% of the catalogue.",
            "top_tier",
            format_dollars("top_tier_potential"),
            "bigint(round(budget_sku_pct))",
        ),
        "outlets": _format_finding_sql(
            "The strongest group of outlets is %s in %s cities, with %s of potential from %s items.",
            "coalesce(best_outlet_type, 'an unknown format')",
            "coalesce(best_outlet_tier, 'unclassified')",
            format_dollars("best_outlet_potential"),
            "format_number(best_outlet_breadth, 0)",
        ),
        "shelf space": _format_finding_sql(
            "%s gets the most shelf space per listing and %s the least.",
            "most_visible_category",
            "least_visible_category",
        ),
        "categories": _format_finding_sql(
            "%s leads with %s of potential, and %s yields the most per item.",
            "leading_category",
            format_dollars("leading_potential"),
            "most_efficient_category",
        ),
    }
    return findings.selectExpr(
        stack_expr(
            [
                {"topic": literal(topic), "sentence": expr}
                for topic, expr in sentence_exprs.items()
            ]
        )
    )


def _min_by_sql(
    metric: str, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> str:
    """Build a SQL aggregate that returns the keys and extra columns of the row with the smallest non-null metric."""
    fields = [metric, *(f"{key} IS NULL, {key}" for key in keys), *extra_cols]
    return f"(min(struct({', '.join(fields)})) FILTER (WHERE {metric} IS NOT NULL))"


def _format_finding_sql(template: str, *values: str) -> str:
    all_non_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    return f"IF({all_non_null}, format_string({literal(template)}, {', '.join(values)}), {literal(NO_FINDING_MESSAGE)})"
