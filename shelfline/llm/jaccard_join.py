"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021), with min-hashes in place of
learned partitioning. The steps are:

1. Deduplicate identical shingle sets, and prune sets with too many tokens that occur in no other set.
2. Sort the remaining sets by min-hash and split them into size-bounded groups, each stored with its token union.
3. Link the groups of a large near-duplicate cluster to a leader group, to avoid comparing them pairwise.
4. Generate candidate group pairs from the matrix, which has one cell for each token in each group's union.
5. Verify the candidates, using a member's overlap with the other group's union as a similarity bound for pruning.

Grouping only affects performance. No step drops an edge that would change a connected component, and step 3 is
skipped when the similar pairs themselves are requested.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.llm.arrays import (
    bounded_slices,
    from_list_array,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    to_list_array,
)
from shelfline.llm.components import connected_components
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Columns,
    skew_join,
    checkpoint,
    select_keyed_texts,
    map_partitions,
    map_texts,
    deduplicate_by_key,
    pack_keyed_rows,
)
from shelfline.llm.texts import Texts, ngram_hashes
from shelfline.llm.token_groups import GROUP_TYPE, TokenGroup
from shelfline.operators.joins import broadcast_materialised_if_small, salted_join
from shelfline.session import get_shuffle_partitions
from shelfline.sources.scratch import run_with_scratch_cleanup

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_SETS = 256
GROUP_TOKENS = 2**18

_MIN_HASHES = 4


def near_duplicate_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Texts are split on whitespace, and A to Z are lowercased. A text with fewer than `words` words is a single
    shingle. Returns one row per input row with doc_id, n_shingles and component_id, the smallest doc_id in the
    component. A text that is null or has no words has no shingles and matches nothing. Duplicate rows are preserved,
    and null ids sort last. Shingles and sets are compared by 64-bit hashes. Other columns are ignored.
    """
    return run_with_scratch_cleanup(
        lambda: _with_component_representatives(docs, words, percent, group_sets),
        checkpoint,
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"IF(first.doc_key = {NULL_ID_SENTINEL}, doc_id, first.doc_key) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep one row per component of `near_duplicate_components`, the one with the smallest id, with all its columns."""
    assignments = run_with_scratch_cleanup(
        lambda: _with_component_representatives(docs, words, percent, GROUP_SETS),
        checkpoint,
    )
    representatives = assignments.where(
        "doc_key = first.doc_key AND text_key = first.text_key"
    )
    return (
        deduplicate_by_key(pack_keyed_rows(docs), DOCUMENT_KEY_COLUMNS)
        .join(representatives, DOCUMENT_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Return the edges of the `near_duplicate_components` graph: first_id, doc_id, n_shared, n_union and `similarity`.

    Documents with identical shingle sets are represented by their smallest id. Each of the others gets one row that
    pairs it with that id at a similarity of 1. Each pair of similar representatives gets one row, smaller id first.
    The output is therefore quadratic in a cluster's distinct near-duplicates, but linear in its exact duplicates.

    Texts that are null or have no words are never paired, and null ids sort last. Rows with the same id and text
    count as one document, while different texts with the same id can be paired. Other columns are ignored.
    """
    pairs = run_with_scratch_cleanup(
        lambda: _find_document_pairs(docs, words, percent, group_sets), checkpoint
    )
    return pairs.selectExpr(
        f"nullif(least(a, b), {NULL_ID_SENTINEL}) AS first_id",
        f"nullif(greatest(a, b), {NULL_ID_SENTINEL}) AS doc_id",
        "n_shared",
        "n_union",
        "n_shared / n_union AS similarity",
    )


def _build_grouped_sets(
    docs: DataFrame, words: int, percent: int, group_sets: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row set signatures, the distinct sets, and the token groups built from the candidate sets."""
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must be from 1 to 100, and words at least 1")
    texts = select_keyed_texts(docs)
    signatures = checkpoint(
        map_texts(
            texts,
            partial(_compute_set_signatures, words=words, percent=percent),
            "doc_id long, doc_key long, text_key int, set_id long, size long, prefix array<long>",
        )
    )
    sets = checkpoint(_deduplicate_sets(signatures, percent))
    candidates = broadcast_materialised_if_small(
        sets.where("may_link").select("set_id", "first.*")
    )
    shingled = map_texts(
        texts.join(candidates, DOCUMENT_KEY_COLUMNS),
        lambda batch, texts: {
            "set_id": batch["set_id"],
            "tokens": to_list_array(*_shingle_sets(texts, words)),
        },
        "set_id long, tokens array<long>",
    )
    return (
        signatures,
        sets,
        checkpoint(
            _build_groups(
                checkpoint(shingled.dropDuplicates(["set_id"])), percent, group_sets
            )
        ),
    )


def _find_document_pairs(
    docs: DataFrame, words: int, percent: int, group_sets: int
) -> DataFrame:
    """Pair exact duplicates with their representative, and similar representatives with each other.

    Returns the document keys `a` and `b`, n_shared and n_union.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for query_group, target_group in _iter_group_pairs(batch):
                yield query_group.pairs_with(target_group, percent)

    signatures, sets, groups = _build_grouped_sets(docs, words, percent, group_sets)
    labels = broadcast_materialised_if_small(
        groups.selectExpr("group_id", "group_id AS label")
    )
    self_pairs = groups.where("size(group.sizes) > 1").selectExpr(
        "group_id AS query", "group_id AS target"
    )
    group_pairs = _join_pair_groups(
        groups, _find_candidate_pairs(groups, labels, percent).unionByName(self_pairs)
    )
    set_edges = edges = checkpoint(
        map_partitions(
            group_pairs, verify_pairs, "a long, b long, n_shared long, n_union long"
        )
    )
    for join_key, other_key in ("ab", "ba"):
        representatives = sets.selectExpr(f"set_id AS {join_key}", "first.doc_key")
        edges = skew_join(
            edges,
            representatives,
            [join_key],
            other_key,
            counts=set_edges.groupBy(join_key).count(),
        )
        edges = edges.drop(join_key).withColumnRenamed("doc_key", join_key)

    set_members = skew_join(
        signatures.select("set_id", *DOCUMENT_KEY_COLUMNS).distinct(),
        sets,
        ["set_id"],
        spread_by="doc_key",
    )
    return edges.unionByName(
        set_members.where("first <> struct(doc_key, text_key)").selectExpr(
            "first.doc_key AS a", "doc_key AS b", "size AS n_shared", "size AS n_union"
        )
    )


def _with_component_representatives(
    docs: DataFrame, words: int, percent: int, group_sets: int
) -> DataFrame:
    """Return each row's keys and set size, with the keys of its component's representative document as `first`."""
    signatures, sets, groups = _build_grouped_sets(docs, words, percent, group_sets)
    leader_edges = checkpoint(
        _open(groups, _pair_with_largest_clusters(groups), percent)
    )
    labels = groups.selectExpr("group_id", "group_id AS node").join(
        connected_components(leader_edges), "node", "left"
    )
    labels = checkpoint(
        labels.selectExpr("group_id", "coalesce(component, group_id) AS label")
    )
    edges = _open(
        groups,
        _find_candidate_pairs(groups, broadcast_materialised_if_small(labels), percent),
        percent,
    )
    components = connected_components(leader_edges.unionByName(edges))

    roots = groups.selectExpr(
        "inline(arrays_zip(group.set_ids, group.roots)) AS (set_id, node)"
    )
    assignments = sets.join(roots.join(components, "node", "left"), "set_id", "left")
    assignments = checkpoint(
        assignments.selectExpr(
            "set_id", "first", "coalesce(component, node, set_id) AS component"
        )
    )
    representatives = assignments.groupBy("component").agg(
        *aliased_columns(first="min(first)")
    )
    representative_by_set = skew_join(
        assignments.drop("first"), representatives, ["component"], spread_by="set_id"
    )
    rows = skew_join(
        signatures.drop("prefix"),
        representative_by_set,
        ["set_id"],
        spread_by="doc_key",
        how="left",
    )
    return rows.select(
        "doc_id",
        *DOCUMENT_KEY_COLUMNS,
        "size",
        *aliased_columns(first="coalesce(first, struct(doc_key, text_key))"),
    )


def _shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, in ascending order, as (offsets, values)."""
    tokenized = texts.spaced_words()
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    hashes = np.insert(
        tokenized.hashes(), np.repeat(tokenized.offsets[1:], words - 1), 0
    )
    counts = np.maximum(tokenized.counts - words + 1, tokenized.counts > 0)
    starts = tokenized.offsets[:-1] + (words - 1) * np.arange(len(texts))
    shingles = mix64(ngram_hashes(hashes, words)[concat_ranges(starts, counts)]).view(
        np.int64
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        lengths_to_offsets(is_first_occurrence)[offsets],
        shingles[is_first_occurrence],
    )


def _compute_set_signatures(
    batch: pa.RecordBatch, texts: Texts, words: int, percent: int
) -> Columns:
    """Compute each shingle set's hash, size and prefix.

    The prefix holds the smallest tokens: as many as can be unmatched at the threshold, plus an eighth of the rest.
    """
    offsets, tokens = _shingle_sets(texts, words)
    sizes = np.diff(offsets)
    min_overlap = (percent * sizes + 99) // 100
    prefix_lengths = sizes - min_overlap + (min_overlap + 7) // 8
    return {
        **{name: batch[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)},
        "set_id": np.diff(lengths_to_offsets(tokens)[offsets]),
        "size": sizes,
        "prefix": to_list_array(
            lengths_to_offsets(prefix_lengths),
            tokens[concat_ranges(offsets[:-1], prefix_lengths)],
        ),
    }


def _deduplicate_sets(signatures: DataFrame, percent: int) -> DataFrame:
    """Return each distinct set with its representative document (`first`) and prefix filter result (`may_link`).

    The smallest tokens shared by two similar sets appear in both prefixes, and fill a prefix except for the number
    of tokens that can be unmatched. A set with more tokens than that unique to its prefix cannot have a match.
    """
    by_token = signatures.selectExpr("set_id", "explode(prefix) AS token").groupBy(
        "token"
    )
    unique_counts = (
        by_token.agg(*aliased_columns(set_id="min(set_id)", last="max(set_id)"))
        .where("set_id = last")
        .groupBy("set_id")
        .count()
    )
    sets = (
        signatures.where("size > 0")
        .groupBy("set_id")
        .agg(*aliased_columns(size="max(size)", first="min(struct(doc_key, text_key))"))
    )
    return with_columns(
        sets.join(unique_counts, "set_id", "left"),
        may_link=f"100 * (size - coalesce(count, 0)) >= {percent} * size",
    )


def _build_groups(sets: DataFrame, percent: int, group_sets: int) -> DataFrame:
    """Build token groups with group_id (a member's root), `group` and, for large clusters, their common `min_hashes`.

    A set's blocking key (`family`) is its most frequent min-hash, so a near-duplicate stays with similar sets even
    if an edit changed its smallest token. Range partitioning spreads a large family across many tasks.
    """
    min_hashes = sets.selectExpr(
        "set_id", f"explode(slice(tokens, 1, {_MIN_HASHES})) AS token"
    )
    token_counts = checkpoint(min_hashes.groupBy("token").count())
    hashes_with_counts = skew_join(
        min_hashes, token_counts, ["token"], spread_by="set_id", counts=token_counts
    )
    blocking_keys = hashes_with_counts.groupBy("set_id").agg(
        *aliased_columns(family="max_by(token, struct(count, token))")
    )
    rows = with_columns(
        sets.join(blocking_keys, "set_id"),
        min_hashes=f"slice(tokens, 1, {_MIN_HASHES})",
    )
    sort_keys = ["family", "min_hashes", "set_id"]
    return map_partitions(
        rows.repartitionByRange(
            get_shuffle_partitions(sets.sparkSession), *sort_keys
        ).sortWithinPartitions(*sort_keys),
        partial(_split_into_groups, percent=percent, group_sets=group_sets),
        f"group_id long, min_hashes array<long>, group {GROUP_TYPE}",
    )


def _split_into_groups(
    batches: Iterator[pa.RecordBatch], percent: int, group_sets: int
) -> Iterator[Columns]:
    """Split each `family` into size-bounded groups. Each large cluster of connected members gets its own group."""
    for batch in batches:
        set_ids, (offsets, tokens) = batch["set_id"].to_numpy(), from_list_array(
            batch["tokens"]
        )
        blocking_keys = batch["family"].to_numpy()
        chunk_offsets = run_offsets(
            blocking_keys,
            concat_ranges(0, np.diff(run_offsets(blocking_keys))) // group_sets,
        )
        clusters, other_groups = [], []
        for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
            for rows in bounded_slices(offsets[start : end + 1], GROUP_TOKENS):
                token_offsets = offsets[start + rows.start : start + rows.stop + 1]
                group = TokenGroup.of(
                    set_ids[start:end][rows],
                    np.diff(token_offsets),
                    tokens[token_offsets[0] : token_offsets[-1]],
                    percent,
                )
                roots, counts = np.unique(group.roots, return_counts=True)
                for root in roots[counts > max(group_sets // 16, 1)]:
                    clusters.append(group.select(group.roots == root))
                    group = group.select(group.roots != root)
                if len(group.roots):
                    other_groups.append(group)
        yield {
            "group_id": [group.roots[0] for group in clusters + other_groups],
            "min_hashes": [cluster.usual_tokens()[:_MIN_HASHES] for cluster in clusters]
            + [tokens[:0]] * len(other_groups),
            "group": TokenGroup.to_arrow(clusters + other_groups),
        }


def _pair_with_largest_clusters(groups: DataFrame) -> DataFrame:
    """Pair each cluster with the largest cluster for each of its min-hashes, giving only a few pairs per group."""
    clusters = groups.selectExpr(
        "group_id", "size(group.sizes) AS members", "explode(min_hashes) AS token"
    )
    leaders = clusters.groupBy("token").agg(
        *aliased_columns(target="max_by(group_id, struct(members, group_id))")
    )
    pairs = skew_join(clusters, leaders, ["token"], spread_by="group_id").selectExpr(
        "group_id AS query", "target"
    )
    return pairs.where("query <> target").distinct()


def _find_candidate_pairs(
    groups: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return group pairs that may contain similar sets. Same-label groups are already connected and are never paired.

    Prefix filtering orders tokens by the number of groups that contain them and probes only each set's rarest ones,
    so tokens from a common passage only pair up groups whose sets contain little else.
    """
    matrix = groups.join(labels, "group_id").selectExpr(
        "group_id", "label", "explode(group.tokens) AS token"
    )
    token_counts = matrix.groupBy("token").agg(
        *aliased_columns(count="count(*)", is_shared="min(label) < max(label)")
    )
    token_counts = checkpoint(token_counts.where("is_shared").drop("is_shared"))
    cells = skew_join(
        matrix, token_counts, ["token"], spread_by="group_id", counts=token_counts
    )
    shared_tokens = cells.groupBy("group_id").agg(
        *aliased_columns(
            label="min(label)", cells="sort_array(collect_list(struct(count, token)))"
        )
    )
    entries = map_partitions(
        groups.join(shared_tokens, "group_id").select(
            "label", "group", "cells.token", "cells.count"
        ),
        partial(_prefix_entries, percent=percent),
        "label long, token long, count long, smallest long, reach long, probes boolean",
    )
    entries = checkpoint(
        entries.groupBy("token", "count", "label").agg(
            *aliased_columns(
                smallest="min(smallest)", reach="max(reach)", probes="any(probes)"
            )
        )
    )
    probe_entries = entries.where("probes").selectExpr(
        "token", "count", "struct(label, smallest, reach) AS q"
    )
    index_entries = entries.selectExpr(
        "token", "count", "struct(label, smallest, reach) AS t"
    )
    candidates = salted_join(
        probe_entries,
        index_entries,
        ["token", "count"],
        spread_by="q.label",
        blocks=f"count / {GROUP_SETS}",
    )
    candidates = candidates.where(
        "q.label <> t.label AND q.smallest <= t.reach AND t.smallest <= q.reach"
    )
    candidates = candidates.selectExpr(
        "least(q.label, t.label) AS a", "greatest(q.label, t.label) AS b"
    ).distinct()
    return (
        candidates.join(labels.toDF("query", "a"), "a")
        .join(labels.toDF("target", "b"), "b")
        .select("query", "target")
    )


def _prefix_entries(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Columns]:
    for batch in batches:
        (offsets, tokens), (_, counts) = from_list_array(
            batch["token"]
        ), from_list_array(batch["count"])
        group_entries = [
            group.prefix_entries(tokens[offsets[row] : offsets[row + 1]], percent)
            for row, group in enumerate(TokenGroup.from_arrow(batch["group"]))
        ]
        entries = {
            name: np.concatenate([part[name] for part in group_entries])
            for name in group_entries[0]
        }
        row_indices = parent_indices([len(part["rank"]) for part in group_entries])
        cell_indices = offsets[row_indices] + entries["rank"]
        yield {
            **entries,
            "label": batch["label"].take(row_indices),
            "token": tokens[cell_indices],
            "count": counts[cell_indices],
        }


def _open(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Verify candidate group pairs and return all their matches, collapsed to edges (`a`, `b`) between roots."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            a, b = np.concatenate(
                [
                    query_group.links_to(target_group, percent)
                    for query_group, target_group in _iter_group_pairs(batch)
                ]
            ).T
            yield {"a": a, "b": b}

    return map_partitions(
        _join_pair_groups(groups, pairs), verify_pairs, "a long, b long"
    )


def _join_pair_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each (`query`, `target`) pair to the data of its two groups, as `queries` and `group`."""
    pairs = checkpoint(pairs)
    pairs_with_queries = skew_join(
        pairs,
        groups.selectExpr("group_id AS query", "group AS queries"),
        ["query"],
        "target",
    )
    targets = groups.selectExpr("group_id AS target", "group")
    counts = pairs.groupBy("target").count()
    return skew_join(pairs_with_queries, targets, ["target"], "query", counts=counts)


def _iter_group_pairs(batch: pa.RecordBatch) -> Iterator[tuple[TokenGroup, TokenGroup]]:
    return zip(
        TokenGroup.from_arrow(batch["queries"]), TokenGroup.from_arrow(batch["group"])
    )
