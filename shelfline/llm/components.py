"""Distributed connected components using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration ranks the nodes
randomly, maps every node to the lowest-ranked node it is known to reach, and relabels the edges. Each task fully
contracts its own partition, so the number of iterations is at worst logarithmic and usually one or two.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import aliased_columns
from shelfline.llm.arrays import mix64
from shelfline.llm.steps import (
    Columns,
    skew_join,
    checkpoint,
    checkpoint_and_measure,
    map_partitions,
)

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` (a representative node) for every node with an edge (`a`, `b`) to another node."""
    mappings: list[DataFrame] = []
    while True:
        distinct_df = (
            edges_df.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        checkpoint_df, metrics = checkpoint_and_measure(distinct_df, edges="count(*)")
        if not metrics["edges"]:
            break
        local_labels_df = map_partitions(
            checkpoint_df.repartition(metrics["edges"] // edges_per_task + 1),
            partial(_label_local_components, seed=len(mappings)),
            "node long, target long, rank long",
        )
        mappings.append(
            checkpoint(
                local_labels_df.groupBy("node").agg(
                    *aliased_columns(target="min_by(target, rank)")
                )
            )
        )
        edges_df = checkpoint_df
        for endpoint, other_endpoint in ("ab", "ba"):
            mapping_df = mappings[-1].withColumnRenamed("node", endpoint)
            edges_df = skew_join(
                edges_df,
                mapping_df,
                [endpoint],
                other_endpoint,
                counts=checkpoint_df.groupBy(endpoint).count(),
            )
            edges_df = edges_df.withColumnRenamed("target", f"new_{endpoint}")
        edges_df = edges_df.selectExpr("new_a AS a", "new_b AS b")

    components_df = (mappings.pop() if mappings else checkpoint_df).toDF(
        "node", "component"
    )
    for mapping_df in reversed(mappings):
        joined_df = skew_join(
            mapping_df,
            components_df.withColumnRenamed("node", "target"),
            ["target"],
            "node",
            "left",
        )
        components_df = checkpoint(
            joined_df.selectExpr("node", "coalesce(component, target) AS component")
        )
    return components_df


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 of an in-memory graph with the smallest node in their component."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        endpoints = np.concatenate(endpoints, axis=1)
        ranks = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            ranks.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = local_connected_components(len(ranks), *local_ids.reshape(2, -1))
        yield {"node": nodes, "target": nodes[roots], "rank": ranks[roots]}
