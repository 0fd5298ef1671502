"""k-means clustering, warm-started from an existing cluster assignment.

MLlib's k-means initialises centroids randomly, so it may converge to a worse result than a simple baseline or leave
a cluster empty. Starting from that baseline, and only ever reducing the sum of squared distances, avoids both.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from shelfline.functions.sql import with_columns, literal, aliased_columns

MAX_ITERATIONS = 300

Centroid = tuple[float, ...]


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    initial_label_expr: str,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Add a `cluster` column (1 to `k`), initialised from the at most `k` groups defined by `initial_label_expr`.

    On convergence, no point is more than `tolerance` further from its own cluster's mean than from the nearest one.
    Each iteration runs one aggregation over `points_df`, so it should be cached or materialised.
    """
    clusters = _summarise_clusters(points_df, features, initial_label_expr)
    if not clusters:
        return with_columns(points_df, cluster="1")
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(
            [
                *(tuple(cluster.mean) for cluster in clusters),
                *_split_widest_cluster(clusters, k),
            ]
        )
        label_expr = _nearest_centroid(features, centroids)
        clusters = _summarise_clusters(points_df, features, label_expr)
        converged = all(
            math.dist(cluster.mean, centroids[cluster.label - 1]) <= tolerance / 2
            for cluster in clusters
        )
        if (
            converged
            and len(clusters) == len(centroids)
            and not _split_widest_cluster(clusters, k)
        ):
            return with_columns(points_df, cluster=label_expr)
    raise ArithmeticError(f"The clusters are still moving after {MAX_ITERATIONS} steps")


def _summarise_clusters(
    points_df: DataFrame, features: Sequence[str], label_expr: str
) -> list[Row]:
    def aggregate_features(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}({feature})' for feature in features)})"

    return (
        points_df.groupBy(*aliased_columns(label=label_expr))
        .agg(
            *aliased_columns(
                size="count(*)",
                mean=aggregate_features("avg"),
                spread=aggregate_features("stddev_pop"),
                low=aggregate_features("min"),
                high=aggregate_features("max"),
            )
        )
        .collect()
    )


def _split_widest_cluster(clusters: Sequence[Row], k: int) -> list[Centroid]:
    """Return a new centroid that splits the cluster with the highest inertia along its highest-variance axis.

    The result is empty if there are already `k` clusters or none can be split.
    """
    splittable = [cluster for cluster in clusters if cluster.low != cluster.high]
    if len(clusters) >= k or not splittable:
        return []
    widest = max(
        splittable,
        key=lambda cluster: (
            cluster.size * math.hypot(*cluster.spread) ** 2,
            cluster.mean,
        ),
    )
    axis = widest.spread.index(max(widest.spread))
    # A centroid one standard deviation towards the further extreme is always assigned at least that extreme point.
    shift_towards_max = (
        widest.high[axis] - widest.mean[axis] >= widest.mean[axis] - widest.low[axis]
    )
    centroid = list(widest.mean)
    centroid[axis] += widest.spread[axis] if shift_towards_max else -widest.spread[axis]
    return [tuple(centroid)]


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> str:
    squared_distances = ", ".join(
        " + ".join(
            f"pow({feature} - {literal(value)}, 2)"
            for feature, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position(array({squared_distances}), array_min(array({squared_distances}))))"
