"""Run-length encoded Burrows-Wheeler transform (BWT) of a text shard, with suffix array samples at run boundaries.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018), and Boucher
et al., "PHONI: streamed matching statistics with multi-genome references" (2021).
"""

from dataclasses import dataclass

import numpy as np

from shelfline.llm.arrays import is_run_start, lengths_to_offsets, run_offsets
from shelfline.llm.texts import Texts, overlapping_longs

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
CAPACITY = 2**_POSITION_BITS - 1
# A symbol is a byte value or phrase id plus one. Zero is reserved for the terminator of each text.
_SYMBOL_BITS = _POSITION_BITS
_SYMBOLS_PER_LONG = 2


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index. Rows are the sorted suffixes, and a run is a range of rows preceded by the same symbol.

    Run i starts at row `run_rows[i]` and has the BWT symbol `heads[i]`. `first_samples[i]` and `last_samples[i]`
    are the start positions of its first and last suffix. `end_rows` holds the row of each text's terminator.
    """

    symbols: np.ndarray
    text_offsets: np.ndarray
    heads: np.ndarray
    run_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    end_rows: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "RunLengthIndex":
        """Build the index from texts made of bytes or of dense, zero-based phrase ids."""
        symbols = np.insert(texts.data.astype(np.uint32) + 1, texts.offsets[1:], 0)
        if len(symbols) > CAPACITY:
            raise ValueError(
                f"A shard holds at most {CAPACITY} symbols, not {len(symbols)}"
            )
        suffixes = _suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_rows = run_offsets(bwt).astype(np.int32)
        first, last = run_rows[:-1], run_rows[1:] - 1
        end_rows = np.argsort(suffixes[: len(texts)])
        return cls(
            symbols,
            texts.offsets,
            bwt[first],
            run_rows,
            suffixes[first],
            suffixes[last],
            end_rows,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring starting at each position that also occurs elsewhere in the shard.

        All texts are streamed backwards through the index in lockstep. A suffix's longest match is in the row above
        or below its own. Inside a run that neighbour is preceded by the same symbol, so the match grows by one.
        At a run boundary it is replaced by the match with a sampled suffix of the nearest run of that symbol.
        """
        runs = self._run_table()
        find_run = _RunFinder(self.run_rows)
        longest_first = np.argsort(-np.diff(self.text_offsets))
        lengths = np.diff(self.text_offsets)[longest_first]
        ends = self.text_offsets[1:][longest_first]
        rows = self.end_rows[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        statistics = np.zeros(self.text_offsets[-1], np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for suffix_length, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            first, last, lf_shift, top_lcp, bottom_lcp = runs.take(
                find_run(rows), axis=0
            ).T
            lcp_above = np.where(rows == first, top_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last, bottom_lcp, lcp_below[:n_active] + 1)
            statistics[ends[:n_active] - suffix_length] = np.minimum(
                np.maximum(lcp_above, lcp_below), suffix_length
            )
            rows = rows + lf_shift
        return statistics

    def _run_table(self) -> np.ndarray:
        """Return each run's first and last row, LF-mapping shift, and longest common prefix (LCP) at both boundaries."""
        first = self.run_rows[:-1]
        last = self.run_rows[1:] - 1
        lf_starts, top_lcp, bottom_lcp = np.zeros((3, len(first)), np.int32)
        by_head = np.argsort(self.heads, kind="stable")
        lf_starts[by_head] = lengths_to_offsets(np.diff(self.run_rows)[by_head])[:-1]
        successors = np.flatnonzero(
            ~is_run_start(self.heads[by_head]) & (self.heads[by_head] > 0)
        )
        prev_runs = by_head[successors - 1]
        next_runs = by_head[successors]
        top_lcp[next_runs] = bottom_lcp[prev_runs] = 1 + _common_prefix_lengths(
            self.symbols, self.last_samples[prev_runs], self.first_samples[next_runs]
        )
        return np.column_stack([first, last, lf_starts - first, top_lcp, bottom_lcp])


class _RunFinder:
    """Maps rows to runs using rank queries on a bit vector that marks the first row of each run."""

    def __init__(self, run_rows: np.ndarray):
        bits = np.zeros(64 * (run_rows[-1] // 64 + 1), bool)
        bits[run_rows[:-1]] = True
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._last_before = lengths_to_offsets(np.bitwise_count(self._words)) - 1

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        word_index = rows >> 6
        return self._last_before[word_index] + np.bitwise_count(
            self._words[word_index] << (~rows & 63).view(np.uint64)
        )


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    size = len(symbols)
    positions = np.arange(size)
    keys = np.zeros(size, np.int64)
    ranks = np.empty(size, np.int32)
    for shift in range(_SYMBOLS_PER_LONG):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] += symbols[shift:] + 1
    prefix_length = _SYMBOLS_PER_LONG
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffixes = keys & CAPACITY
        keys >>= _POSITION_BITS
        is_new_rank = is_run_start(keys)
        if is_new_rank.all():
            return suffixes.astype(np.int32)
        ranks[suffixes] = np.cumsum(is_new_rank, dtype=np.int32)
        keys[:] = ranks
        keys <<= _POSITION_BITS
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of positions. Lengths past the end of a text are inexact."""
    longs = overlapping_longs(symbols)
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    n_compared = 0
    while len(active_pairs):
        diff_bits = longs[left] ^ longs[right]
        lengths[active_pairs] = np.int32(n_compared) + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 5
        )
        n_compared += _SYMBOLS_PER_LONG
        still_matching = np.flatnonzero(
            (diff_bits == 0)
            & (np.maximum(left, right) + _SYMBOLS_PER_LONG < len(symbols))
        )
        active_pairs = active_pairs[still_matching]
        left = left[still_matching] + _SYMBOLS_PER_LONG
        right = right[still_matching] + _SYMBOLS_PER_LONG
    return lengths
