"""Detection of passages that occurred earlier in a corpus, at arbitrary word boundaries.

A *window* is a word sequence of the minimum length, and its *key* is its minimizer: the smallest hash of its n-grams.
A *chunk* is a run of consecutive windows with the same minimizer position, so chunking is content-defined rather than
based on punctuation. Equal windows have equal keys, and no chunk contains two equal windows. A later copy of a chunk
therefore contains only duplicates, and the first copy contains none unless a different chunk shares its key. Only
those chunks, which mostly lie at the edges of a repeated passage, are compared window by window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import aliased_columns
from shelfline.llm.arrays import (
    from_list_array,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    checkpoint,
    take_columns,
    map_texts,
)
from shelfline.llm.texts import Texts, Words, ngram_hashes

_DIGEST_SCHEMA = (
    "high long, low long, rank double, doc_key long, text_key int, place int"
)


def find_first_seen_windows(ranked_docs: DataFrame, width: int) -> DataFrame:
    """Return each document's first-seen window positions: whole chunks (`new_pieces`) and single ones (`new_windows`).

    `ranked_docs` has `DOCUMENT_KEY_COLUMNS`, text and rank. Only first occurrences go downstream, avoiding hot keys.
    """

    def hash_chunks(batch: pa.RecordBatch, texts: Texts) -> Columns:
        windows = _Windows.of(texts.plain_words(), width)
        chunk_starts = windows.pieces[:-1]
        high, low = (np.add.reduceat(half, chunk_starts) for half in windows.digests())
        return {
            **windows.places(batch, chunk_starts),
            "high": high,
            "low": low,
            "key": windows.keys[chunk_starts],
        }

    def hash_candidate_windows(batch: pa.RecordBatch, texts: Texts) -> Columns:
        windows = _Windows.of(texts.plain_words(), width)
        candidate_indices = np.flatnonzero(windows.in_pieces(batch["doubtful"]))
        high, low = (half[candidate_indices] for half in windows.digests())
        return {**windows.places(batch, candidate_indices), "high": high, "low": low}

    chunks = checkpoint(
        _earliest_per_digest(
            map_texts(ranked_docs, hash_chunks, f"{_DIGEST_SCHEMA}, key long"), "key"
        )
    )
    location_aggs = {name: f"min({name})" for name in (*DOCUMENT_KEY_COLUMNS, "place")}
    unique_keys = (
        chunks.groupBy("key")
        .agg(*aliased_columns(pieces="count(*)", **location_aggs))
        .where("pieces = 1")
    )
    chunk_positions = chunks.selectExpr(*DOCUMENT_KEY_COLUMNS, "place").unionByName(
        unique_keys.selectExpr(*DOCUMENT_KEY_COLUMNS, "place AS alone"),
        allowMissingColumns=True,
    )
    classified_chunks = checkpoint(
        chunk_positions.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            *aliased_columns(
                new_pieces="collect_list(alone)",
                doubtful="array_except(collect_list(place), collect_list(alone))",
            )
        )
    )
    candidate_docs = ranked_docs.join(
        classified_chunks.where("size(doubtful) > 0").drop("new_pieces"),
        DOCUMENT_KEY_COLUMNS,
    )
    new_windows = _earliest_per_digest(
        map_texts(candidate_docs, hash_candidate_windows, _DIGEST_SCHEMA)
    )
    new_windows = new_windows.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *aliased_columns(new_windows="collect_list(place)")
    )
    return classified_chunks.drop("doubtful").join(
        new_windows, DOCUMENT_KEY_COLUMNS, "left"
    )


def repeated_word_mask(batch: pa.RecordBatch, words: Words, width: int) -> np.ndarray:
    """Return a mask of the words in previously seen windows. `batch` has the columns of `find_first_seen_windows`."""
    windows = _Windows.of(words, width)
    duplicate_starts = windows.starts[
        ~(windows.in_pieces(batch["new_pieces"]) | windows.listed(batch["new_windows"]))
    ]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + width] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _earliest_per_digest(digests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the document keys, position (`place`) and `extra_columns` of the earliest row for each digest."""
    columns = [*DOCUMENT_KEY_COLUMNS, "place", *extra_columns]
    earliest_rows = digests.groupBy("high", "low").agg(
        *aliased_columns(first=f"min(struct(rank, {', '.join(columns)}))")
    )
    return earliest_rows.select(*(f"first.{name}" for name in columns))


@dataclass(frozen=True)
class _Windows:
    """A batch's sliding windows, identified by their first word. `offsets` delimits texts and `pieces` delimits chunks."""

    hashes: np.ndarray
    width: int
    starts: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "_Windows":
        hashes = words.hashes()
        window_counts = np.maximum(words.counts - width + 1, 0)
        gram = max(width // 3, 1)
        minimizers = gram_hashes = mix64(ngram_hashes(hashes, gram)).view(np.int64)
        for _ in range(width - gram):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        starts = concat_ranges(words.offsets[:-1], window_counts)
        keys = minimizers[starts]
        is_chunk_start = is_run_start(parent_indices(window_counts), keys)
        # In periodic text, a key can persist after its n-gram leaves the window, so start a new chunk there too.
        is_chunk_start[1:] |= gram_hashes[starts[:-1]] == keys[:-1]
        return cls(
            hashes,
            width,
            starts,
            keys,
            lengths_to_offsets(window_counts),
            np.append(np.flatnonzero(is_chunk_start), len(starts)),
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both halves of an order-sensitive 128-bit hash of each window's words."""
        halves = (
            ngram_hashes(hashes, self.width)[self.starts]
            for hashes in (self.hashes, mix64(self.hashes))
        )
        return tuple(mix64(half).view(np.int64) for half in halves)

    def places(self, batch: pa.RecordBatch, window_indices: np.ndarray) -> Columns:
        """Return the document keys, rank and position within the document (`place`) of the given windows."""
        rows = np.searchsorted(self.offsets, window_indices, "right") - 1
        return {
            **take_columns(batch, [*DOCUMENT_KEY_COLUMNS, "rank"], rows),
            "place": window_indices - self.offsets[rows],
        }

    def listed(self, position_lists: pa.ListArray) -> np.ndarray:
        """Return a mask of the windows whose position is in their text's list."""
        offsets, positions = from_list_array(position_lists)
        is_listed = np.zeros(len(self.starts), bool)
        is_listed[positions + np.repeat(self.offsets[:-1], np.diff(offsets))] = True
        return is_listed

    def in_pieces(self, position_lists: pa.ListArray) -> np.ndarray:
        """Return a mask of the windows whose chunk starts at a position in their text's list."""
        return np.repeat(
            self.listed(position_lists)[self.pieces[:-1]], np.diff(self.pieces)
        )
