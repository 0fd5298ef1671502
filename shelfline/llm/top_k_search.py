"""Exact top-k search by integer inner product, using score-at-a-time evaluation on impact-ordered indexes.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006). A *posting* is one component of
one vector, and its *impact* is its quantised magnitude. Postings with the same dimension, sign and impact form a
*segment*. Segments are accumulated in descending impact order until the upper bound on the remaining postings rules
out all but a few top-k candidates. Those candidates are then rescored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import with_columns, literal, aliased_columns
from shelfline.llm.arrays import (
    from_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shelfline.llm.steps import checkpoint_and_measure, ship_library
from shelfline.operators.rows import top_per_group
from shelfline.session import get_shuffle_partitions

# Approximate number of candidates a task indexes, and of queries it runs against that index.
TILE_ROWS = 8192

_IMPACT_BITS = 3
_QUERY_BATCH_SIZE = 128
_RESCORE_BATCH_COMPONENTS = 2**19
# Once at most this fraction of the vectors remain candidates, rescoring is cheaper than reading more postings.
_RESCORE_FRACTION = 1 / 16
# Squared norms below this limit guarantee that every inner product fits in 64 bits.
_MAX_SQUARED_LENGTH = float(2**62)


def quantise(embeddings_df: DataFrame, scale: float) -> DataFrame:
    """Return vec_id and `vector`, computed as floor(scale * x) for each component x of the `embedding` column.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is large enough
    for scores to overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    scaled_expr = f"{literal(float(scale))} * double(x)"
    squared_norm_expr = (
        f"aggregate(embedding, 0D, (sum, x) -> sum + pow({scaled_expr}, 2))"
    )
    valid_df = embeddings_df.where(
        f"vec_id IS NOT NULL AND {squared_norm_expr} < {literal(_MAX_SQUARED_LENGTH)}"
    )
    vectors_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scaled_expr})) AS vector",
    )
    return vectors_df.groupBy("vec_id").agg(*aliased_columns(vector="max(vector)"))


def search_top_k(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query: query_id, rank (1-based), vec_id and score.

    Both inputs must be in the format returned by `quantise`; other columns are ignored. Self-matches (same id) are
    excluded, and ties are broken by ascending vec_id. Shorter vectors are zero-padded. Candidates and queries are
    hash-partitioned into tiles by id, so duplicate vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            n_dims = max(
                1,
                *(
                    np.diff(_flatten_vectors(table)[0]).max()
                    for table in (query_table, candidate_table)
                ),
            )
            index = ImpactIndex(
                candidate_table["vec_id"].to_numpy(),
                _to_matrix(candidate_table, n_dims),
            )
            for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
                batch = query_table[start : start + _QUERY_BATCH_SIZE]
                results.append(
                    index.search(
                        batch["vec_id"].to_numpy(), _to_matrix(batch, n_dims), k
                    )
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    spark = candidates_df.sparkSession
    ship_library(spark)
    queries_df, query_stats = checkpoint_and_measure(
        queries_df.select("vec_id", "vector"), vectors="count(*)"
    )
    candidates_df, candidate_stats = checkpoint_and_measure(
        candidates_df.select("vec_id", "vector"), vectors="count(*)"
    )
    n_blocks = query_stats["vectors"] // tile_rows + 1
    n_shards = candidate_stats["vectors"] // tile_rows + 1
    queries_df = with_columns(
        queries_df,
        block=f"pmod(hash(vec_id), {n_blocks})",
        shard=f"explode(sequence(0, {n_shards - 1}))",
    )
    candidates_df = with_columns(
        candidates_df,
        block=f"explode(sequence(0, {n_blocks - 1}))",
        shard=f"pmod(hash(vec_id), {n_shards})",
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = get_shuffle_partitions(spark)
    tile_keys = ["block", "shard"]
    queries_df, candidates_df = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries_df, candidates_df)
    )
    matches_df = queries_df.cogroup(candidates_df).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k_df = top_per_group(matches_df, ["query_id"], ["score DESC", "vec_id"], k)
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


class ImpactIndex:
    """An inverted index over one shard's vectors, with postings grouped into segments by descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        rows, dimensions = np.nonzero(self._vectors)
        values = self._vectors[rows, dimensions]
        exponents = np.frexp(np.abs(values))[1]
        truncated_bits = np.maximum(exponents - _IMPACT_BITS, 0)
        impacts = np.sign(values) * (np.abs(values) >> truncated_bits << truncated_bits)
        order = np.lexsort([impacts, dimensions, -np.abs(impacts)])
        rows, dimensions, impacts, exponents = (
            rows[order],
            dimensions[order],
            impacts[order],
            exponents[order],
        )

        # Each tier holds the segments that share a binary exponent, and each vector's residual norm after them.
        residuals = self._vectors.astype(np.float64)
        self._longest = np.linalg.norm(residuals, axis=1).max()
        self._tiers = []
        tier_offsets = run_offsets(exponents)
        for tier in map(slice, tier_offsets[:-1], tier_offsets[1:]):
            segment_offsets = (
                tier.start + run_offsets(dimensions[tier], impacts[tier])
            ).tolist()
            segments = [
                (dimensions[start], int(impacts[start]), rows[start:end])
                for start, end in zip(segment_offsets, segment_offsets[1:])
            ]
            residuals[rows[tier], dimensions[tier]] -= impacts[tier]
            self._tiers.append((segments, np.linalg.norm(residuals, axis=1)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k in this shard as an array with three rows: query ids, vector ids and scores."""
        is_candidate, threshold = self.possible_members(queries, k + 1)
        vector_idx, query_idx = np.nonzero(is_candidate)
        scores = self._exact_scores(queries, query_idx, vector_idx)
        is_match = (scores >= threshold[query_idx]) & (
            self._ids[vector_idx] != query_ids[query_idx]
        )
        vector_idx = vector_idx[is_match]
        query_idx = query_idx[is_match]
        scores = scores[is_match]
        order = np.lexsort([-scores, query_idx])
        top_k_idx = order[concat_ranges(0, np.bincount(query_idx)) < k]
        return np.stack(
            [
                query_ids[query_idx[top_k_idx]],
                self._ids[vector_idx[top_k_idx]],
                scores[top_k_idx],
            ]
        )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each query's top-k candidates and a lower bound on its k-th highest score.

        By the Cauchy-Schwarz inequality, a vector's remaining postings add at most its residual norm times the
        query norm.
        """
        k = min(k, len(self._ids))
        # The margin absorbs all floating-point rounding error.
        query_norms = np.linalg.norm(queries, axis=1)
        margin = 1e-9 * self._longest
        is_candidate = np.ones((len(self._ids), len(queries)), bool)
        threshold = np.full(len(queries), np.iinfo(np.int64).min)
        for scores, residual_norms in self._partial_scores(queries, query_norms.max()):
            top_k_idx = np.argpartition(scores.T, -k, axis=1)[:, -k:]
            exact_scores = self._exact_scores(
                queries, np.repeat(np.arange(len(queries)), k), top_k_idx.ravel()
            )
            threshold = np.maximum(threshold, exact_scores.reshape(-1, k).min(axis=1))
            is_candidate &= (
                np.outer(residual_norms + margin, query_norms) + scores >= threshold
            )
            if np.count_nonzero(is_candidate) <= _RESCORE_FRACTION * is_candidate.size:
                break
        return is_candidate, threshold

    def _partial_scores(
        self, queries: np.ndarray, max_query_norm: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the vector-by-query accumulators and residual norms after each tier where pruning is worth trying."""
        dtype = (
            np.int32 if (max_query_norm + 1) * (self._longest + 1) < 2**31 else np.int64
        )
        weights = np.ascontiguousarray(queries.T, dtype)
        scores = np.zeros((len(self._ids), len(queries)), dtype)
        for segments, residual_norms in self._tiers:
            for dimension, impact, rows in segments:
                scores[rows] += impact * weights[dimension]
            if residual_norms.mean() < self._longest / 3:
                yield scores, residual_norms

    def _exact_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(vector_idx), np.int64)
        batch_size = _RESCORE_BATCH_COMPONENTS // queries.shape[1] + 1
        for start in range(0, len(vector_idx), batch_size):
            batch_slice = slice(start, start + batch_size)
            scores[batch_slice] = np.einsum(
                "ij,ij->i",
                queries[query_idx[batch_slice]],
                self._vectors[vector_idx[batch_slice]],
            )
        return scores


def _flatten_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_list_array(table["vector"].combine_chunks())


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    offsets, values = _flatten_vectors(table)
    matrix = np.zeros((len(table), n_dims), np.int64)
    matrix[parent_indices(np.diff(offsets)), concat_ranges(0, np.diff(offsets))] = (
        values
    )
    return matrix
