"""An inverted index that uses block-max WAND to retrieve all entries meeting a score threshold for a batch of queries.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Blocks are aligned on entry
ids, as in Dimopoulos, Nepomnyachiy and Suel (2013), so that all of a query's posting lists skip a block together.
"""

import numpy as np
import pandas as pd

from shelfline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

BLOCK_ENTRIES = 8

_CURSOR_BATCH_SIZE = 2**16
_LOWEST_BIT = np.array(
    [(mask & -mask).bit_length() - 1 for mask in range(2**BLOCK_ENTRIES)]
)


class BlockMaxIndex:
    """Posting lists split into blocks, each with its maximum impact and a bitmask of entries containing the term."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort([entries, terms])
        terms = terms[order]
        entries = entries[order]
        self._impacts = impacts[order]
        self._first_postings = block_starts = run_offsets(
            terms, entries // BLOCK_ENTRIES
        )[:-1]
        self._block_numbers = entries[block_starts] // BLOCK_ENTRIES
        self._block_count = self._block_numbers.max(initial=0) + 1
        self._maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._masks = np.bitwise_or.reduceat(1 << entries % BLOCK_ENTRIES, block_starts)
        self._lists = run_offsets(terms[block_starts])
        self.vocabulary = pd.Index(terms[block_starts][self._lists[:-1]])

    def retrieve(
        self, offsets: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) meeting the threshold. Each query holds distinct vocabulary indices."""
        matches = []
        lengths = self._lists[term_ids + 1] - self._lists[term_ids]
        cursor_offsets = lengths_to_offsets(lengths)[offsets]
        for batch in bounded_slices(
            cursor_offsets + self._block_count * np.arange(len(offsets)),
            _CURSOR_BATCH_SIZE,
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            cursor_counts = np.diff(cursor_offsets[batch.start : batch.stop + 1])
            blocks = concat_ranges(
                self._lists[term_ids[term_slice]], lengths[term_slice]
            )
            # Group cursors by (query, block number). Prune groups whose summed block maxima are below the threshold.
            group_ids = (
                np.repeat(
                    self._block_count * np.arange(len(cursor_counts)), cursor_counts
                )
                + self._block_numbers[blocks]
            )
            is_candidate = np.bincount(group_ids, self._maxima[blocks]) >= threshold
            candidate_groups = np.flatnonzero(is_candidate)
            cursors = np.flatnonzero(is_candidate[group_ids])
            for candidate, position, score in self._wand(
                lengths_to_offsets(is_candidate)[group_ids[cursors]],
                blocks[cursors],
                threshold,
            ):
                query, block = divmod(candidate_groups[candidate], self._block_count)
                matches.append(
                    (batch.start + query, block * BLOCK_ENTRIES + position, score)
                )
        return matches

    def scores(self, term_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against a single query, without applying a threshold."""
        blocks = concat_ranges(
            self._lists[term_ids], self._lists[term_ids + 1] - self._lists[term_ids]
        )
        scores = np.zeros(len(entries))
        for i, entry in enumerate(entries):
            bit = 1 << entry % BLOCK_ENTRIES
            entry_blocks = blocks[
                (self._block_numbers[blocks] == entry // BLOCK_ENTRIES)
                & (self._masks[blocks] & bit > 0)
            ]
            postings = self._first_postings[entry_blocks] + np.bitwise_count(
                self._masks[entry_blocks] & (bit - 1)
            )
            scores[i] = self._impacts[postings].sum()
        return scores

    def _wand(
        self, group_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run vectorised WAND over all (query, block number) groups, scoring only the pivot entries.

        The pivot is the first entry where the summed block maxima of the cursors at or before it meet the threshold.
        """
        matches, remaining_masks = [], self._masks[blocks]
        while len(group_ids):
            num_groups = group_ids.max() + 1
            positions = group_ids * BLOCK_ENTRIES + _LOWEST_BIT[remaining_masks]
            upper_bounds = (
                np.bincount(positions, self._maxima[blocks], num_groups * BLOCK_ENTRIES)
                .reshape(num_groups, -1)
                .cumsum(axis=1)
            )
            pivots = np.count_nonzero(upper_bounds < threshold, axis=1)
            pivot_bits = (1 << pivots)[group_ids]
            on_pivot = np.flatnonzero(remaining_masks & pivot_bits)
            pivot_blocks = blocks[on_pivot]
            postings = self._first_postings[pivot_blocks] + np.bitwise_count(
                self._masks[pivot_blocks] & (pivot_bits[on_pivot] - 1)
            )
            scores = np.bincount(
                group_ids[on_pivot], self._impacts[postings], num_groups
            )
            hits = np.flatnonzero(scores >= threshold)
            matches.extend(zip(hits, pivots[hits], scores[hits]))
            remaining_masks &= -2 * pivot_bits
            active = np.flatnonzero(remaining_masks)
            group_ids = group_ids[active]
            blocks = blocks[active]
            remaining_masks = remaining_masks[active]
        return matches
