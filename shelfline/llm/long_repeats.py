"""Exact deduplication of long substrings using matching statistics over run-length indexes.

The corpus does not fit in one index, and streaming each document through every shard would take quadratic time, so
the text is partitioned by content. A *window* is a substring of the minimum length, and its *key* is its minimizer:
the smallest hash of its n-grams. A *chunk* is the text of consecutive windows with the same key. Equal windows have
equal keys, so they land in the same shard. Hashes are only used for sharding; matching compares the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    from_list_array,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sorted_unique,
    true_runs,
)
from shelfline.llm.phrase_matches import repeated_window_mask
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    skew_join,
    checkpoint,
    checkpoint_and_measure,
    take_columns,
    select_keyed_texts,
    map_partitions,
    map_texts,
)
from shelfline.llm.texts import Texts, overlapping_longs
from shelfline.operators.joins import broadcast_materialised_if_small
from shelfline.operators.rows import union_all
from shelfline.session import get_shuffle_partitions
from shelfline.sources.scratch import run_with_scratch_cleanup

MIN_BYTES = 400
# Maximum bytes of distinct text per key in a shard. Larger keys are split by rekeying on longer n-grams.
KEY_BYTES = 2**18
SHARD_BYTES = 2**19

_HASH_BLOCK_BYTES = 2**14
_CHUNK_SCHEMA = "doc_key long, text_key int, start long, key long, text binary"


def remove_long_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns one
    row per input row: doc_id, n_bytes, `kept` (the remaining UTF-8 bytes, which may end mid-character) and `removed`
    (the maximal removed byte ranges, end exclusive). Null texts are treated as empty, and texts shorter than
    `min_bytes` are unchanged. Duplicate rows match each other, so both are emptied. Other columns are ignored.
    """
    if not 8 <= min_bytes <= KEY_BYTES or key_bytes > KEY_BYTES:
        raise ValueError(
            f"min_bytes must be at least 8, and neither it nor key_bytes may exceed {KEY_BYTES}"
        )
    texts = select_keyed_texts(docs)
    matched_ranges = run_with_scratch_cleanup(
        lambda: _find_matched_ranges(texts, min_bytes, key_bytes), checkpoint
    )
    return map_texts(
        texts.join(matched_ranges, DOCUMENT_KEY_COLUMNS, "left"),
        _remove_matched_ranges,
        "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>",
    )


def _find_matched_ranges(texts: DataFrame, window: int, key_bytes: int) -> DataFrame:
    """Return the `starts` and `ends` of byte ranges covering all long matches, for each document that has any."""
    chunks = _chunk_with_bounded_keys(texts, window, key_bytes)
    distinct_chunks = chunks.groupBy("key", "digest", "text").count()
    sharded = distinct_chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "key"
    ).sortWithinPartitions("key")
    matches = checkpoint(
        map_partitions(
            sharded,
            partial(_find_long_matches, window=window),
            "key long, digest long, offset long, length long",
        )
    )
    doc_matches = skew_join(
        chunks.drop("text"), matches, ["key", "digest"], spread_by="doc_key, start"
    )
    return doc_matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *aliased_columns(
            starts="collect_list(start + offset)",
            ends="collect_list(start + offset + length)",
        )
    )


def _chunk_with_bounded_keys(
    texts: DataFrame, window: int, key_bytes: int
) -> DataFrame:
    """Return chunks covering each candidate window exactly once, with at most `key_bytes` of distinct text per key.

    A common line creates a hot key shared by windows from many contexts. Those windows are rekeyed on longer n-grams,
    up to the full window length if needed, at which point all chunks of a key are identical and count as one.
    """

    def checkpoint_with_digest(chunks: DataFrame) -> DataFrame:
        return checkpoint(with_columns(chunks, digest="xxhash64(text)"))

    gram = max(window // 3, 8)
    chunks, bounded_chunks = (
        checkpoint_with_digest(_find_candidate_chunks(texts, window, gram)),
        [],
    )
    while gram < window:
        chunk_sizes = chunks.groupBy("key", "digest").agg(
            *aliased_columns(size="max(length(text))")
        )
        hot_keys = (
            chunk_sizes.groupBy("key")
            .agg(*aliased_columns(size="sum(size)"))
            .where(f"size > {key_bytes}")
            .select("key")
        )
        hot_keys, stats = checkpoint_and_measure(hot_keys, keys="count(*)")
        if not stats["keys"]:
            break
        hot_keys = broadcast_materialised_if_small(hot_keys)
        bounded_chunks.append(chunks.join(hot_keys, "key", "left_anti"))
        gram = window - (window - gram) // 4
        rechunk = partial(_rechunk_spans, window=window, gram=gram)
        chunks = checkpoint_with_digest(
            map_texts(chunks.join(hot_keys, "key", "left_semi"), rechunk, _CHUNK_SCHEMA)
        )
    return union_all([*bounded_chunks, chunks])


def _find_candidate_chunks(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the chunks whose key occurs more than once.

    Documents are joined to their unique keys rather than their repeated ones, so no join has a hot key.
    """

    def extract_chunk_keys(batch: pa.RecordBatch, texts: Texts) -> Columns:
        starts, stops, keys = _key_runs(texts, window, gram)
        rows = texts.text_at(starts)
        text_offsets = texts.offsets[rows]
        return {
            **take_columns(batch, DOCUMENT_KEY_COLUMNS, rows),
            "key": keys,
            "start": starts - text_offsets,
            "stop": stops - text_offsets,
        }

    def chunk_candidate_spans(batch: pa.RecordBatch, texts: Texts) -> Columns:
        starts = np.sort(
            np.append(texts.offsets[:-1], _to_batch_positions(batch["stops"], texts))
        )
        stops = np.sort(
            np.append(
                texts.offsets[1:] - window + 1,
                _to_batch_positions(batch["starts"], texts),
            )
        )
        starts, stops = starts[starts < stops], stops[starts < stops]
        rows = texts.text_at(starts)
        spans = pa.record_batch(
            {
                **take_columns(batch, DOCUMENT_KEY_COLUMNS, rows),
                "start": starts - texts.offsets[rows],
            }
        )
        return _rechunk_spans(
            spans, texts.excerpts(starts, stops + window - 1), window, gram
        )

    eligible_texts = texts.where(f"length(text) >= {window}").drop("doc_id")
    keys = map_texts(
        eligible_texts,
        extract_chunk_keys,
        "key long, doc_key long, text_key int, start int, stop int",
    )
    location_aggs = {
        name: f"min({name})" for name in (*DOCUMENT_KEY_COLUMNS, "start", "stop")
    }
    unique_keys = (
        keys.groupBy("key")
        .agg(*aliased_columns(pieces="count(*)", **location_aggs))
        .where("pieces = 1")
    )
    unique_ranges = unique_keys.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *aliased_columns(
            starts="collect_list(start)",
            stops="collect_list(stop)",
            windows="sum(stop - start)",
        )
    )
    candidate_texts = eligible_texts.join(
        unique_ranges, DOCUMENT_KEY_COLUMNS, "left"
    ).where(f"coalesce(windows, 0) <= length(text) - {window}")
    return map_texts(candidate_texts, chunk_candidate_spans, _CHUNK_SCHEMA)


def _rechunk_spans(
    batch: pa.RecordBatch, texts: Texts, window: int, gram: int
) -> Columns:
    """Split text spans into chunks. The `start` column holds each span's offset in its document."""
    starts, stops, keys = _key_runs(texts, window, gram)
    rows = texts.text_at(starts)
    return {
        **take_columns(batch, DOCUMENT_KEY_COLUMNS, rows),
        "start": batch["start"].to_numpy()[rows] + starts - texts.offsets[rows],
        "key": keys,
        "text": texts.excerpts(starts, stops + window - 1).to_binary(),
    }


def _key_runs(
    texts: Texts, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's half-open range of window start positions and its key, as (starts, stops, keys).

    In periodic text, a key can persist after its n-gram leaves the window, so one run may contain duplicate windows.
    Such a run is split where that first happens, so its key never counts as unique, and then into equal-sized chunks.
    """
    change_positions, keys, recurrences = _key_changes(texts.data, window, gram)
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = sorted_unique(
        np.concatenate([change_positions, texts.offsets, start_limits])
    )
    boundaries = sorted_unique(
        np.append(
            boundaries,
            np.append(recurrences, 0)[
                np.searchsorted(recurrences, boundaries, "right")
            ],
        )
    )
    in_bounds = boundaries[:-1] < start_limits[texts.text_at(boundaries[:-1])]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    max_windows = window - gram + 1
    chunk_counts = -((starts - stops) // max_windows)
    starts = np.repeat(starts, chunk_counts) + max_windows * concat_ranges(
        0, chunk_counts
    )
    stops = np.minimum(starts + max_windows, np.repeat(stops, chunk_counts))
    return starts, stops, keys[np.searchsorted(change_positions, starts, "right") - 1]


def _key_changes(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return where the key changes, the new keys, and where a key persists after its n-gram leaves the window."""
    change_positions, keys, recurrences = ([np.empty(0, np.int64)] for _ in range(3))
    for block_start in range(0, len(data) - window + 1, _HASH_BLOCK_BYTES):
        hashes = _ngram_hashes(
            data[block_start : block_start + _HASH_BLOCK_BYTES + window], gram
        )
        minimizers, covered_bytes = hashes, gram
        while covered_bytes < window:
            step = min(covered_bytes - gram + 1, window - covered_bytes)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered_bytes = covered_bytes + step
        is_new_key = is_run_start(minimizers)
        change_positions.append(block_start + np.flatnonzero(is_new_key))
        keys.append(minimizers[is_new_key])
        recurrences.append(
            block_start
            + 1
            + np.flatnonzero(
                ~is_new_key[1:] & (hashes[: len(minimizers) - 1] == minimizers[:-1])
            )
        )
    change_positions, keys, recurrences = map(
        np.concatenate, (change_positions, keys, recurrences)
    )
    return change_positions[is_run_start(keys)], keys[is_run_start(keys)], recurrences


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` bytes at each position, using prefix doubling."""
    hashes = overlapping_longs(data)[: len(data) - 7] * GOLDEN_GAMMA
    covered_bytes = 8
    while covered_bytes < length:
        step = min(covered_bytes, length - covered_bytes)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_GAMMA
        hashes = combined
        covered_bytes = covered_bytes + step
    return hashes.view(np.int64)


def _find_long_matches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Index distinct, key-sorted chunks one shard at a time, and yield each chunk's ranges covered by long matches."""
    for batch in _rebatch_on_key_boundaries(batches):
        key_offsets = run_offsets(batch["key"].to_numpy())
        # Copies beyond the second do not affect the matching statistics, and a key's only chunk has nothing to match.
        copy_counts = np.minimum(batch["count"].to_numpy(), 2)
        copy_counts[
            key_offsets[:-1][np.add.reduceat(copy_counts, key_offsets[:-1]) == 1]
        ] = 0
        for key_slice in bounded_slices(
            lengths_to_offsets(copy_counts * Texts.of(batch["text"]).lengths)[
                key_offsets
            ],
            SHARD_BYTES,
        ):
            shard_start = key_offsets[key_slice.start]
            shard_end = key_offsets[key_slice.stop]
            shard = batch.take(
                shard_start + parent_indices(copy_counts[shard_start:shard_end])
            )
            texts = Texts.of(shard["text"])
            starts, stops = true_runs(repeated_window_mask(texts, window))
            rows = texts.text_at(starts)
            yield {
                **take_columns(shard, ["key", "digest"], rows),
                "offset": starts - texts.offsets[rows],
                "length": stops - starts + window - 1,
            }


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_key_offset = run_offsets(batch["key"].to_numpy())[-2]
        if last_key_offset:
            yield batch[:last_key_offset]
        pending = [batch[last_key_offset:]]
    yield from pending


def _remove_matched_ranges(batch: pa.RecordBatch, texts: Texts) -> Columns:
    """Merge each document's overlapping or adjacent matched ranges and remove them from its text."""
    starts = np.sort(_to_batch_positions(batch["starts"], texts))
    ends = np.sort(_to_batch_positions(batch["ends"], texts))
    is_range_start = is_run_start(texts.text_at(starts))
    is_range_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "kept": texts.without(starts, ends).to_binary(),
        "removed": texts.span_lists(starts, ends),
    }


def _to_batch_positions(position_lists: pa.ListArray, texts: Texts) -> np.ndarray:
    """Flatten lists of text-relative positions into positions in the batch's byte buffer."""
    offsets, positions = from_list_array(position_lists)
    return positions + np.repeat(texts.offsets[:-1], np.diff(offsets))
