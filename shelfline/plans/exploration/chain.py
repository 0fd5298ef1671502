"""Chain-level analysis of the raw catalogue: visibility, outlet mix, catalogue breadth and price bands."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS
from shelfline.functions.missing import finite_or_null
from shelfline.functions.numbers import percent
from shelfline.functions.sql import literal, aliased_columns, stack_expr
from shelfline.functions.statistics import mode_from_counts
from shelfline.operators.joins import null_safe_join
from shelfline.operators.ranks import exact_quantiles
from shelfline.sources.tables import create_small_df

BAND_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def visibility_audit(raw_df: DataFrame) -> DataFrame:
    """Return one row counting the visibility values that are missing, negative, zero, valid and above 1."""
    return raw_df.select(
        *aliased_columns(visibility=finite_or_null("item_visibility"))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            missing_rows="count_if(visibility IS NULL)",
            negative_rows="count_if(visibility < 0)",
            zero_rows="count_if(visibility = 0)",
            valid_rows="count_if(visibility > 0 AND visibility <= 1)",
            above_one_rows="count_if(visibility > 1)",
            zero_pct=percent("count_if(visibility = 0)", "count(*)"),
        )
    )


def outlet_mix(raw_df: DataFrame) -> DataFrame:
    """Return the row count, row percentage and outlet count per outlet type and per city tier."""
    attributes = ("outlet_type", "outlet_location_type")
    outlet_row_counts = raw_df.groupBy("outlet_identifier", *attributes).count()
    unpivoted = outlet_row_counts.selectExpr(
        "outlet_identifier",
        "count",
        stack_expr(
            [{"attribute": literal(column), "label": column} for column in attributes]
        ),
    )
    label_counts = (
        unpivoted.where("label IS NOT NULL")
        .groupBy("attribute", "label")
        .agg(
            *aliased_columns(
                row_count="sum(count)", outlet_count="count(DISTINCT outlet_identifier)"
            )
        )
    )
    totals = label_counts.groupBy("attribute").agg(
        *aliased_columns(labelled_rows="sum(row_count)")
    )
    return null_safe_join(label_counts, totals, ["attribute"]).selectExpr(
        "attribute",
        "label",
        "row_count",
        f"{percent('row_count', 'labelled_rows')} AS row_pct",
        "outlet_count",
    )


def breadth_by_opening_year(raw_df: DataFrame) -> DataFrame:
    """Count distinct outlets and items per opening year, and find each year's outlet with the most SKUs."""
    listings = (
        raw_df.where(f"{HAS_IDENTIFIERS} AND outlet_establishment_year IS NOT NULL")
        .selectExpr(
            "outlet_establishment_year AS opening_year",
            "outlet_identifier",
            "item_identifier",
        )
        .distinct()
    )
    outlet_stats = (
        listings.groupBy("opening_year", "outlet_identifier")
        .count()
        .groupBy("opening_year")
        .agg(
            *aliased_columns(
                outlet_count="count(*)",
                widest_outlet=mode_from_counts("outlet_identifier", "count"),
                widest_skus="max(count)",
            )
        )
    )
    sku_counts = listings.groupBy("opening_year").agg(
        *aliased_columns(skus="count(DISTINCT item_identifier)")
    )
    return outlet_stats.join(sku_counts, "opening_year").select(
        "opening_year", "outlet_count", "skus", "widest_outlet", "widest_skus"
    )


def price_quartile_bands(raw_df: DataFrame) -> DataFrame:
    """Count rows and SKUs in each exact price quartile band. A price on a boundary falls in the lower band."""
    prices = raw_df.select(
        "item_identifier", *aliased_columns(price=finite_or_null("item_mrp"))
    ).where("price IS NOT NULL")
    probabilities = {
        f"edge_{i}": probability for i, probability in enumerate(BAND_QUANTILES)
    }
    edges = [
        edge
        for edge in exact_quantiles(prices, [], "price", probabilities).collect()[0]
        if edge is not None
    ]
    bands = create_small_df(
        raw_df.sparkSession,
        (
            {"band": band, "low_price": low, "high_price": high}
            for band, (low, high) in enumerate(zip(edges, edges[1:]), start=1)
        ),
        "band int, low_price double, high_price double",
    )
    band_expr = " + ".join(
        ["1", *(f"int(price > {literal(edge)})" for edge in edges[1:-1])]
    )
    counts = prices.groupBy(*aliased_columns(band=band_expr)).agg(
        *aliased_columns(row_count="count(*)", skus="count(DISTINCT item_identifier)")
    )
    return bands.join(counts, "band", "left").fillna(0, ["row_count", "skus"])
