"""Text batches stored as one contiguous byte array, for vectorised tokenization and word hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_list_array,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is an ASCII letter."""
    return (data | 32) - np.uint8(ord("a")) < 26


def overlapping_longs(values: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each element as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=padded.strides)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of `ngram_size` hashes into one n-gram hash."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        ngrams += hashes[shift : shift + count]
        ngrams *= GOLDEN_GAMMA
    return ngrams


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a zero-copy view of a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert the texts to a string column. Invalid UTF-8 bytes become replacement characters."""
        try:
            return self.to_binary().cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in self.to_binary().to_pylist()
                ],
                pa.large_string(),
            )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges, which may overlap, as separate texts."""
        view = memoryview(self.data)
        joined = b"".join(
            [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return Texts(np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with these byte ranges removed. Ranges must be sorted, disjoint and each within one text."""
        remaining = self.excerpts(np.append(0, ends), np.append(starts, len(self.data)))
        return Texts(
            remaining.data,
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)],
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted byte ranges into one list of (start, end) spans per text, relative to the start of that text."""
        text_starts = self.offsets[self.text_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return to_list_array(np.searchsorted(starts, self.offsets), spans)

    def spaced_words(self) -> "Words":
        """Lowercase ASCII letters and split on whitespace."""
        lowered = self.data | (is_uppercase(self.data).view(np.uint8) * np.uint8(32))
        return Texts(lowered, self.offsets).words(~is_space(self.data))

    def plain_words(self) -> "Words":
        """Tokenize into lowercased runs of Unicode letters, marks and digits."""
        lowered = pc.utf8_lower(self.to_strings())
        texts = Texts.of(
            pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        return texts.words(
            is_letter(texts.data)
            | (texts.data - np.uint8(ord("0")) < 10)
            | (texts.data > 127)
        )

    def plain_word_ranges(self) -> tuple["Words", np.ndarray, np.ndarray]:
        """Return the `plain_words` tokens with their start and end byte offsets in the original data."""
        valid_texts = self
        try:
            self.to_binary().cast(pa.large_string())
        except pa.ArrowInvalid:
            # Replace each invalid byte with a question mark to preserve byte offsets.
            escaped = [
                text.decode(errors="surrogateescape")
                for text in self.to_binary().to_pylist()
            ]
            valid_texts = Texts(
                np.frombuffer("".join(escaped).encode(errors="replace"), np.uint8),
                self.offsets,
            )
        words = valid_texts.plain_words()
        # Normalisation can change a character's byte length, but never the number of characters.
        char_to_byte = np.append(
            np.flatnonzero(valid_texts.data >> 6 != 2), len(valid_texts.data)
        )
        byte_to_char = lengths_to_offsets(words.data >> 6 != 2)
        return (
            words,
            char_to_byte[byte_to_char[words.starts]],
            char_to_byte[byte_to_char[words.ends]],
        )

    def words(self, word_mask: np.ndarray, breaks: np.ndarray | None = None) -> "Words":
        """Tokenize into runs of the bytes selected by `word_mask`, also splitting at every position in `breaks`."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        if breaks is not None:
            continues_word[breaks] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`. Text i contains the words at indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .to_binary()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        longs = overlapping_longs(self.data)
        lengths = self.ends - self.starts
        hashes = longs[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            longs[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)
