"""Driver analysis of the difference in potential between each outlet format and the chain."""

from pyspark.sql import DataFrame

from shelfline.functions.numbers import ratio
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.operators.joins import null_safe_join
from shelfline.plans.marts.models import POTENTIAL
from shelfline.plans.marts.star import StarSchema
from shelfline.sources.scratch import materialize


def potential_drivers(star: StarSchema) -> DataFrame:
    """Compute each format's potential per outlet and decompose its gap to the chain average into four additive effects.

    The effects are breadth (listing more items), mix (listing items with higher chain-wide potential), price (charging
    more for the same items) and shelf space (the residual). Facts with a null potential are excluded.
    """
    facts = materialize(
        star.facts_with("outlet_type")
        .where(f"{POTENTIAL} IS NOT NULL")
        .selectExpr(
            "outlet_type",
            "outlet_id",
            "item_id",
            "item_mrp AS price",
            "item_shelf_fraction AS shelf",
            f"{POTENTIAL} AS potential",
        )
    )
    # Pre-aggregate to exact sums per item and format, so the item means need not be joined to individual facts.
    item_format_totals = facts.groupBy("item_id", "outlet_type").agg(
        *aliased_columns(
            facts="count(*)",
            potential="sum(potential)",
            price="sum(price)",
            shelf="sum(shelf)",
            priced="sum(price * shelf)",
        )
    )
    item_means = item_format_totals.groupBy("item_id").agg(
        *aliased_columns(
            item_potential=ratio("sum(potential)", "sum(facts)"),
            item_price=ratio("sum(price)", "sum(facts)"),
        )
    )
    format_totals = (
        null_safe_join(item_format_totals, item_means, ["item_id"])
        .groupBy("outlet_type")
        .agg(
            *aliased_columns(
                facts="sum(facts)",
                potential="sum(potential)",
                at_item_means="sum(facts * item_potential)",
                by_price="sum(double(priced) - item_price * double(shelf))",
            )
        )
    )
    outlet_counts = facts.groupBy("outlet_type").agg(
        *aliased_columns(outlet_count="count(DISTINCT outlet_id)")
    )
    # These unpartitioned windows run over only one row per format.
    with_chain_means = with_columns(
        null_safe_join(format_totals, outlet_counts, ["outlet_type"]),
        chain_mean=ratio("sum(potential) OVER ()", "sum(facts) OVER ()"),
        chain_breadth=ratio("sum(facts) OVER ()", "sum(outlet_count) OVER ()"),
    )
    return with_chain_means.select(
        "outlet_type",
        "outlet_count",
        *aliased_columns(
            potential_per_outlet="double(potential) / outlet_count",
            breadth_effect="(facts / outlet_count - chain_breadth) * chain_mean",
            mix_effect="(at_item_means - facts * chain_mean) / outlet_count",
            price_effect="by_price / outlet_count",
            shelf_effect="(double(potential) - at_item_means - by_price) / outlet_count",
        ),
    )
