"""Deduplicate paragraphs, lines, sentences or clauses by hashing their words, keeping the first occurrence."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.functions.sql import aliased_columns
from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    sorted_unique,
)
from shelfline.llm.passages import find_first_seen_windows, repeated_word_mask
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    checkpoint,
    take_columns,
    select_keyed_texts,
    map_texts,
)
from shelfline.llm.texts import Texts, Words, is_space
from shelfline.sources.scratch import run_with_scratch_cleanup

# All units except paragraphs end at a line break, or at whitespace that follows one of these delimiters.
UNIT_DELIMITERS = {
    "paragraph": b"",
    "line": b"",
    "sentence": b".!?",
    "clause": b".!?,;:",
}


def remove_repeated_units(
    docs_df: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: str = "0",
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Units are compared by their words, ignoring case, whitespace and punctuation. Occurrences are ordered by the
    numeric SQL expression `rank` (nulls last), then doc_id, then position. A run of consecutive duplicates is removed
    only if it totals at least `min_words` words, which preserves common phrases. Units without words are ignored, and
    are removed only when they fall inside such a run.

    A duplicated passage may start and end mid-unit. If `passage_words` is set, every word n-gram of that length that
    also occurs earlier is removed too, from its first word to its last, regardless of unit boundaries.

    Returns one row per input row: doc_id, the remaining `text`, and `removed`, the removed ranges as UTF-8 byte
    offsets into the original text (end exclusive). Null text is treated as empty. Rows with the same id and text count
    as one document with their lowest rank, and all get the same result. Other columns are ignored.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")

    def hash_units(batch: pa.RecordBatch, texts: Texts) -> Columns:
        units = _Units.of(texts, unit)
        row_idx = texts.text_at(units.starts)
        unit_counts = np.diff(units.offsets)
        high, low = units.digests()
        return {
            **take_columns(batch, [*DOCUMENT_KEY_COLUMNS, "rank"], row_idx),
            "high": high,
            "low": low,
            "place": concat_ranges(0, unit_counts),
        }

    def remove_duplicates(batch: pa.RecordBatch, texts: Texts) -> Columns:
        units = _Units.of(texts, unit)
        offsets, first_positions = from_list_array(batch["earliest"])
        is_duplicate = np.ones(len(units.starts), bool)
        is_duplicate[
            first_positions + np.repeat(units.offsets[:-1], np.diff(offsets))
        ] = False
        runs = run_offsets(is_duplicate, parent_indices(np.diff(units.offsets)))
        is_run_removed = is_duplicate[runs[:-1]] & (
            np.diff(units.words.offsets[runs]) >= min_words
        )
        if passage_words:
            starts, ends = _merge_passage_ranges(
                batch,
                texts,
                units,
                np.repeat(is_run_removed, np.diff(runs)),
                passage_words,
            )
        else:
            starts = units.starts[runs[:-1][is_run_removed]]
            ends = units.ends[runs[1:][is_run_removed] - 1]
        deduplicated_texts = texts.without(starts, ends).to_binary()
        return {
            "doc_id": batch["doc_id"],
            "text": deduplicated_texts,
            "removed": texts.span_lists(starts, ends),
        }

    ranked_df = select_keyed_texts(
        docs_df, f"coalesce(double({rank}), double('inf')) AS rank"
    )
    units_df = map_texts(
        ranked_df,
        hash_units,
        "high long, low long, rank double, doc_key long, text_key int, place int",
    )
    # Each task shuffles one row per digest and only first occurrences are kept, so common units never become hot keys.
    first_occurrences_df = units_df.groupBy("high", "low").agg(
        *aliased_columns(first="min(struct(rank, doc_key, text_key, place))")
    )
    first_positions_df = checkpoint(
        first_occurrences_df.select("first.*")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*aliased_columns(earliest="collect_list(place)"))
    )
    joined_df = select_keyed_texts(docs_df).join(
        first_positions_df, DOCUMENT_KEY_COLUMNS, "left"
    )
    if passage_words:
        joined_df = joined_df.join(
            run_with_scratch_cleanup(
                lambda: find_first_seen_windows(ranked_df, passage_words), checkpoint
            ),
            DOCUMENT_KEY_COLUMNS,
            "left",
        )
    deduplicated_df = map_texts(
        joined_df,
        remove_duplicates,
        "doc_id long, text binary, removed array<struct<start: long, end: long>>",
    )
    return deduplicated_df.selectExpr("doc_id", "string(text) AS text", "removed")


@dataclass(frozen=True)
class _Units:
    """Byte ranges of the units that contain words, including trailing whitespace. `offsets` groups them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: Texts, unit: str) -> "_Units":
        boundaries = _unit_boundaries(texts, unit)
        words = Texts(texts.data, boundaries).plain_words()
        has_words = words.counts > 0
        starts = boundaries[:-1][has_words]
        ends = boundaries[1:][has_words]
        words_by_unit = Words(
            words.data,
            words.starts,
            words.ends,
            lengths_to_offsets(words.counts[has_words]),
        )
        return cls(starts, ends, np.searchsorted(starts, texts.offsets), words_by_unit)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low halves of an order-sensitive 128-bit hash of each unit's words."""
        high = mix64(
            self.words.hashes()
            + concat_ranges(0, self.words.counts).view(np.uint64) * GOLDEN_GAMMA
        )
        first_word_idx = self.words.offsets[:-1]
        return tuple(
            np.add.reduceat(half, first_word_idx).view(np.int64)
            for half in (high, mix64(high))
        )


def _merge_passage_ranges(
    batch: pa.RecordBatch,
    texts: Texts,
    units: _Units,
    is_unit_removed: np.ndarray,
    passage_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of removed units and duplicate passages, merged where no word remains between them."""
    words, starts, ends = texts.plain_word_ranges()
    starts[units.words.offsets[:-1]], ends[units.words.offsets[1:] - 1] = (
        units.starts,
        units.ends,
    )
    is_word_removed = np.repeat(
        is_unit_removed, units.words.counts
    ) | repeated_word_mask(batch, words, passage_words)
    runs = run_offsets(is_word_removed, parent_indices(words.counts))
    is_run_removed = is_word_removed[runs[:-1]]
    return starts[runs[:-1][is_run_removed]], ends[runs[1:][is_run_removed] - 1]


def _unit_boundaries(texts: Texts, unit: str) -> np.ndarray:
    """Return the byte offsets of the unit boundaries, including the start and end of the batch."""
    follows_delimiter = np.zeros(len(texts.data) + 1, bool)
    for delimiter in UNIT_DELIMITERS[unit]:
        follows_delimiter[1:] |= texts.data == delimiter
    follows_delimiter[texts.offsets] = False
    is_terminator = (texts.data == ord("\n")) | (
        follows_delimiter[:-1] & is_space(texts.data)
    )
    boundaries = sorted_unique(
        np.append(np.flatnonzero(is_terminator) + 1, texts.offsets)
    )
    if unit == "paragraph":
        is_blank = np.logical_and.reduceat(is_space(texts.data), boundaries[:-1])
        return sorted_unique(np.append(boundaries[1:][is_blank], texts.offsets))
    return boundaries
