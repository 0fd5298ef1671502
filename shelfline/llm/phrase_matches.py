"""Find repeated byte windows in a shard using a run-length index over its phrases.

Text is split into phrases by content-defined chunking: a boundary falls wherever two adjacent bytes hash to a low
value, so equal strings split identically. Indexing each phrase as one symbol leaves far less to sort and stream than
indexing bytes. Matching statistics then locate each match to within a phrase, and the windows that extend into those
boundary phrases are verified by exact comparison.

Based on Hong et al., "Acceleration of FM-index queries through prefix-free parsing" (2023).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfline.llm.arrays import GOLDEN_GAMMA, concat_ranges, run_offsets
from shelfline.llm.run_length_index import RunLengthIndex
from shelfline.llm.texts import Texts

_MEAN_PHRASE_BYTES = 16
_PAIR_MULTIPLIER = np.uint16(0x9E37)
_FILTER_BITS = 20
_COMPARED_BYTES = 2**20


def repeated_window_mask(texts: Texts, window: int) -> np.ndarray:
    """Return a mask of the positions whose next `window` bytes lie within one text and also occur elsewhere."""
    boundaries = _phrase_boundaries(texts)
    symbols = (
        Texts(texts.data, boundaries).to_binary().dictionary_encode().indices.to_numpy()
    )
    phrases = Texts(symbols, np.searchsorted(boundaries, texts.offsets))
    match_ends = (
        np.arange(len(symbols)) + RunLengthIndex.of(phrases).matching_statistics()
    )

    def get_start_limits(ends: np.ndarray) -> np.ndarray:
        """Return each phrase's exclusive upper bound on the starts of windows that do not extend past its given end."""
        return np.clip(ends - window + 1, boundaries[:-1], boundaries[1:])

    # A repeated window's whole phrases match too, so it ends at most one phrase after the next phrase's match.
    max_ends = boundaries.take(np.append(match_ends[1:], len(symbols)) + 1, mode="clip")
    candidate_limits = get_start_limits(
        np.minimum(max_ends, np.repeat(texts.offsets[1:], phrases.lengths))
    )
    confirmed_limits = get_start_limits(boundaries[match_ends])
    confirmed = concat_ranges(boundaries[:-1], confirmed_limits - boundaries[:-1])
    candidates = concat_ranges(confirmed_limits, candidate_limits - confirmed_limits)

    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[confirmed] = True
    if len(candidates):
        is_repeated[
            _verify_candidate_windows(texts.data, candidates, confirmed, window)
        ] = True
    return is_repeated


def _phrase_boundaries(texts: Texts) -> np.ndarray:
    """Return the start offset of each phrase, followed by the end offset of the last."""
    byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = byte_pairs * _PAIR_MULTIPLIER < 2**16 // _MEAN_PHRASE_BYTES
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _verify_candidate_windows(
    data: np.ndarray, doubtful: np.ndarray, confirmed: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts of the candidates (`doubtful`) that equal another candidate or a confirmed window.

    The windows they match are included. Hashes only select pairs to compare, so collisions cause no false matches.
    """
    starts = np.append(doubtful, confirmed)
    hashes = _window_hashes(data, starts, window)
    buckets = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
    has_candidate = np.zeros(2**_FILTER_BITS, bool)
    has_candidate[buckets[: len(doubtful)]] = True
    pending = np.flatnonzero(has_candidate[buckets])
    pending = pending[np.argsort(hashes[pending])]
    matches = []
    while len(pending):
        group_offsets = run_offsets(hashes[pending])
        representatives = np.repeat(
            pending[group_offsets[:-1]], np.diff(group_offsets) - 1
        )
        others = np.delete(pending, group_offsets[:-1])
        is_equal = _windows_equal(data, starts[representatives], starts[others], window)
        matches += [representatives[is_equal], others[is_equal]]
        pending = others[~is_equal]
    return starts[np.concatenate(matches)]


def _window_hashes(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Compute a polynomial hash of the window at each start offset."""
    powers = np.cumprod(np.full(len(data), GOLDEN_GAMMA))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data, out=prefix_sums[1:])
    return (prefix_sums[starts + window] - prefix_sums[starts]) * powers[-1 - starts]


def _windows_equal(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, window: int
) -> np.ndarray:
    """Return whether the windows at each pair of start offsets contain the same bytes."""
    windows = sliding_window_view(data, window)
    is_equal = np.zeros(len(left), bool)
    chunk_size = _COMPARED_BYTES // window + 1
    for chunk_start in range(0, len(left), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        is_equal[chunk] = (windows[left[chunk]] == windows[right[chunk]]).all(axis=1)
    return is_equal
