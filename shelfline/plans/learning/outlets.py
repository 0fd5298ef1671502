"""Outlet clustering and size classification based on catalogue listings."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shelfline.catalogue import CITY_TIERS, OUTLET_SIZES, OUTLET_TYPES, PRICE_TIERS
from shelfline.functions.numbers import ratio
from shelfline.functions.retail import surrogate_key
from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.functions.statistics import mode_from_counts
from shelfline.operators.clustering import refine_clusters
from shelfline.plans.marts.star import StarSchema
from shelfline.sources.scratch import materialize, materialize_and_measure

NUM_SEGMENTS = 4
SEGMENT_TOLERANCE = 0.005
TIER_SHARE_COLUMNS = ("budget_share", "mid_share", "premium_share")

# An outlet is in the holdout set if its surrogate key starts with one of these digits.
HOLDOUT_HASH_PREFIXES = ("0", "1", "2", "3")
TREE_PARAMS = {"maxDepth": 5, "maxBins": 64, "minInstancesPerNode": 2, "seed": 1}


def outlet_segments(star: StarSchema, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster outlets by price tier mix, initialising assignments from each outlet's most frequent tier."""
    share_exprs = {
        column: ratio(f"count_if(price_tier = {literal(tier)})", "count(*)")
        for column, tier in zip(TIER_SHARE_COLUMNS, PRICE_TIERS)
    }
    listings = star.label(star.pairs.distinct(), "price_tier")
    tier_shares = materialize(
        listings.groupBy("outlet_id").agg(*aliased_columns(**share_exprs))
    )
    features_sql = ", ".join(TIER_SHARE_COLUMNS)
    initial_cluster = f"least(array_position(array({features_sql}), greatest({features_sql})), {num_segments})"
    return refine_clusters(
        tier_shares,
        TIER_SHARE_COLUMNS,
        initial_cluster,
        num_segments,
        SEGMENT_TOLERANCE,
    ).withColumnRenamed("cluster", "segment")


def predict_outlet_size(raw_df: DataFrame) -> DataFrame:
    """Return each outlet's reported size and the size a decision tree predicts from its distinct item count,
    outlet type and city tier. Holdout outlets are excluded from training."""
    is_training = "known_size IS NOT NULL AND NOT held_out"
    outlets, stats = materialize_and_measure(
        _build_outlet_features(raw_df), training=f"count_if({is_training})"
    )
    output_cols = ("outlet_identifier", "known_size", "held_out")
    if not stats["training"]:
        return outlets.selectExpr(*output_cols, "string(NULL) AS predicted_size")

    sizes_expr = f"array({literals(OUTLET_SIZES)})"
    feature_cols = [column for column in outlets.columns if column not in output_cols]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(outlets)
    train_df = with_columns(
        assembled_df.where(is_training),
        label=f"double(array_position({sizes_expr}, known_size) - 1)",
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(OUTLET_SIZES)}}
    model = DecisionTreeClassifier(**TREE_PARAMS).fit(
        train_df.withMetadata("label", label_metadata)
    )
    return model.transform(assembled_df).selectExpr(
        *output_cols, f"{sizes_expr}[int(prediction)] AS predicted_size"
    )


def _build_outlet_features(raw_df: DataFrame) -> DataFrame:
    """Return each outlet's most frequent valid size, distinct item count, and one-hot majority type and city tier."""
    valid_df = raw_df.where("outlet_identifier IS NOT NULL")
    indicators = {
        **{
            f"format_{i}": f"outlet_type = {literal(label)}"
            for i, label in enumerate(OUTLET_TYPES)
        },
        **{
            f"city_{i}": f"outlet_location_type = {literal(label)}"
            for i, label in enumerate(CITY_TIERS)
        },
    }
    size_expr = f"IF(outlet_size IN ({literals(OUTLET_SIZES)}), outlet_size, NULL)"
    size_counts = valid_df.groupBy(
        "outlet_identifier", *aliased_columns(size=size_expr)
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            **{
                name: f"count_if({condition})" for name, condition in indicators.items()
            },
        )
    )
    outlet_features = size_counts.groupBy("outlet_identifier").agg(
        *aliased_columns(
            known_size=mode_from_counts("size", "row_count"),
            held_out=f"left({surrogate_key('outlet_identifier')}, 1) IN ({literals(HOLDOUT_HASH_PREFIXES)})",
            **{
                name: f"double(2 * sum({name}) > sum(row_count))" for name in indicators
            },
        )
    )
    sku_counts = valid_df.groupBy("outlet_identifier").agg(
        *aliased_columns(breadth="count(DISTINCT item_identifier)")
    )
    return outlet_features.join(sku_counts, "outlet_identifier")
