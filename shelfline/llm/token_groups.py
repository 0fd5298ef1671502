"""One row of a token-group matrix: a bounded group of similar sets, stored with the union of their tokens."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from shelfline.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from shelfline.llm.components import local_connected_components

GROUP_TYPE = "struct<set_ids: array<long>, roots: array<long>, sizes: array<long>, tokens: array<long>, cells: array<int>>"

_TOKEN_BATCH_SIZE = 4096

# One entry per pair of similar sets: the member index in each of the two groups, and the intersection size.
_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets. `tokens` is their sorted union, and `cells` holds each member's indices into it.

    Members with the same root are known to be in the same connected component of the similarity graph.
    """

    set_ids: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, set_ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int
    ) -> "TokenGroup":
        """Build a group from concatenated token sets and compute the connected components among them."""
        if len(set_ids) == 1:
            return cls(set_ids, set_ids, sizes, tokens, np.arange(len(tokens)))
        union, cells, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        group = cls(set_ids, set_ids, sizes, union, cells)
        shared_token_idx = np.flatnonzero(token_counts > 1)
        left_idx, right_idx, _ = group._linked(
            shared_token_idx, group, shared_token_idx, percent
        )
        return cls(
            set_ids,
            set_ids[local_connected_components(len(set_ids), left_idx, right_idx)],
            sizes,
            union,
            cells,
        )

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> Iterator["TokenGroup"]:
        field_arrays = [from_list_array(values) for values in column.flatten()]
        for row in range(len(column)):
            yield cls(
                *(
                    values[offsets[row] : offsets[row + 1]]
                    for offsets, values in field_arrays
                )
            )

    @classmethod
    def to_arrow(cls, groups: Sequence["TokenGroup"]) -> pa.StructArray:
        field_values = {
            field.name: [getattr(group, field.name) for group in groups]
            for field in fields(cls)
        }
        field_arrays = [
            to_list_array(lengths_to_offsets([*map(len, rows)]), np.concatenate(rows))
            for rows in field_values.values()
        ]
        return pa.StructArray.from_arrays(field_arrays, list(field_values))

    def select(self, mask: np.ndarray) -> "TokenGroup":
        """Return a group containing only the members selected by a boolean mask."""
        token_idx, cells = np.unique(
            self.cells[np.repeat(mask, self.sizes)], return_inverse=True
        )
        return TokenGroup(
            self.set_ids[mask],
            self.roots[mask],
            self.sizes[mask],
            self.tokens[token_idx],
            cells,
        )

    def usual_tokens(self) -> np.ndarray:
        """Return the tokens that occur in more than half of the members."""
        return self.tokens[2 * np.bincount(self.cells) > len(self.sizes)]

    def links_to(self, other: "TokenGroup", percent: int) -> np.ndarray:
        """Return edges between roots that give the same connectivity as all matches between this group and `other`."""
        left_idx, right_idx, _ = self._matches(other, percent)
        if not len(left_idx):
            return np.empty((0, 2), np.int64)
        roots, root_idx = np.unique(
            np.append(self.roots, other.roots), return_inverse=True
        )
        components = local_connected_components(
            len(roots), root_idx[left_idx], root_idx[len(self.roots) + right_idx]
        )
        return np.column_stack([roots, roots[components]])[roots != roots[components]]

    def pairs_with(self, other: "TokenGroup", percent: int) -> dict[str, np.ndarray]:
        """Return each similar pair once: set ids `a` and `b`, n_shared and n_union. `other` may be this group."""
        left_idx, right_idx, n_shared = self._matches(other, percent)
        if np.array_equal(self.set_ids, other.set_ids):
            left_idx, right_idx, n_shared = (
                values[left_idx < right_idx]
                for values in (left_idx, right_idx, n_shared)
            )
        n_union = self.sizes[left_idx] + other.sizes[right_idx] - n_shared
        return {
            "a": self.set_ids[left_idx],
            "b": other.set_ids[right_idx],
            "n_shared": n_shared,
            "n_union": n_union,
        }

    def prefix_entries(
        self, tokens_by_rarity: np.ndarray, percent: int
    ) -> dict[str, np.ndarray]:
        """Return prefix-filter entries: tokens that can be the first a member shares with a match in another group.

        `tokens_by_rarity` is ordered rarest first; all other tokens in the union are assumed to be unshared. If a
        member's first shared token is its i-th, only the suffix from i can overlap, which gives an upper bound on
        the other set's size (`reach`). Each entry has the token's `rank` in the given order, the minimum size
        (`smallest`) and maximum `reach` of such members, and `probes`, which is true if any of them can match a set
        at least as large as itself.
        """
        ranks = np.full(len(self.tokens), -1)
        ranks[np.searchsorted(self.tokens, tokens_by_rarity)] = np.arange(
            len(tokens_by_rarity)
        )
        member_idx = parent_indices(self.sizes)
        stride = len(tokens_by_rarity) + 1
        ranks = np.sort(member_idx * stride + ranks[self.cells]) - member_idx * stride
        sizes = self.sizes[member_idx]
        max_match_sizes = (100 + percent) * (
            sizes - concat_ranges(0, self.sizes)
        ) // percent - sizes
        prefix_idx = np.flatnonzero(
            (ranks >= 0) & (100 * max_match_sizes >= percent * sizes)
        )
        prefix_idx = prefix_idx[np.argsort(ranks[prefix_idx])]
        ranks = ranks[prefix_idx]
        sizes = sizes[prefix_idx]
        max_match_sizes = max_match_sizes[prefix_idx]
        run_starts = run_offsets(ranks)[:-1]
        return {
            "rank": ranks[run_starts],
            "smallest": np.minimum.reduceat(sizes, run_starts),
            "reach": np.maximum.reduceat(max_match_sizes, run_starts),
            "probes": np.logical_or.reduceat(max_match_sizes >= sizes, run_starts),
        }

    def _matches(self, other: "TokenGroup", percent: int) -> _Matches:
        """Find the pairs of similar members between this group and `other`.

        A member's overlap with the other group's union is an upper bound on its overlap with any set in that group,
        so pairwise comparison is only needed for members whose bound meets the threshold.
        """
        overlap_bounds = np.add.reduceat(
            np.isin(self.tokens, other.tokens, True)[self.cells],
            lengths_to_offsets(self.sizes)[:-1],
        )
        is_candidate = 100 * overlap_bounds >= percent * self.sizes
        if not is_candidate.any():
            return tuple(np.empty((3, 0), np.int64))
        candidates = self if is_candidate.all() else self.select(is_candidate)
        _, left_token_idx, right_token_idx = np.intersect1d(
            candidates.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        left_idx, right_idx, n_shared = candidates._linked(
            left_token_idx, other, right_token_idx, percent
        )
        return np.flatnonzero(is_candidate)[left_idx], right_idx, n_shared

    def _linked(
        self,
        left_token_idx: np.ndarray,
        other: "TokenGroup",
        right_token_idx: np.ndarray,
        percent: int,
    ) -> _Matches:
        """Find the member pairs that meet the Jaccard threshold, given the shared tokens' indices in both unions."""
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(left_token_idx), _TOKEN_BATCH_SIZE):
            batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
            overlaps += (
                self._incidence(left_token_idx[batch_slice])
                @ other._incidence(right_token_idx[batch_slice]).T
            ).astype(np.int64)
        left_idx, right_idx = np.nonzero(
            (100 + percent) * overlaps
            >= percent * np.add.outer(self.sizes, other.sizes)
        )
        return left_idx, right_idx, overlaps[left_idx, right_idx]

    def _incidence(self, token_idx: np.ndarray) -> np.ndarray:
        """Build the binary member-by-token incidence matrix for the given token indices."""
        columns = np.full(len(self.tokens), len(token_idx))
        columns[token_idx] = np.arange(len(token_idx))
        matrix = np.zeros((len(self.sizes), len(token_idx) + 1), np.float32)
        matrix[parent_indices(self.sizes), columns[self.cells]] = 1
        return matrix[:, :-1]
