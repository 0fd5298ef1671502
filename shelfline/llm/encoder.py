"""Encode batches of texts as token ids with the `tokenizers` library."""

import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.texts import Texts, is_uppercase, is_letter, is_space

# Limits for each worker's token id cache: number of words, and bytes per word.
MAX_CACHED_WORDS = 250_000
MAX_CACHED_WORD_BYTES = 40

# Bounds memory use: the library's encoding of even a single word takes about a kilobyte.
_TEXT_BATCH_SIZE = 2048
# Latin-1 lowercase letters, which are unchanged by Unicode composition and lowercasing.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = "The  cat's Hat, sat.\n\tOn 12,5 mats... It's A,b.C É Été\r\n(Quoted) x"


class Encoder:
    """A tokenizer wrapper that encodes without adding special tokens, padding or truncating.

    The library spends most of its time on normalisation and pre-tokenization. If encoding a probe text whole gives
    the same ids as encoding its lowercased words individually, each distinct word is encoded once and cached. If a
    second probe passes, words with only lowercase letters take a fast path that skips both steps and calls the
    tokenizer's model directly.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[bytes, bytes] = {}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        fast_path_probe = pa.array(
            [
                _LOWERCASE_LETTERS,
                *_LOWERCASE_LETTERS,
                *(f"a{token.lower()}a" for token in added_tokens),
            ]
        )
        fast_path_probe = Texts.of(
            fast_path_probe.filter(_is_lowercase_word(fast_path_probe))
        )
        self.has_shortcut = (
            self._encode_plain(fast_path_probe).to_binary()
            == self._encode_whole(fast_path_probe).to_binary()
        )
        per_word_probe = Texts.of(pa.array([_PROBE_TEXT, *added_tokens]))
        self.by_words = np.array_equal(
            self._encode_by_words(per_word_probe).data,
            self._encode_whole(per_word_probe).data,
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as (offsets, values)."""
        packed_ids = (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )
        return packed_ids.offsets // 4, packed_ids.data.view("<i4")

    def _encode_whole(self, texts: Texts) -> Texts:
        """Encode each text with the full tokenizer pipeline, packing each token id into four bytes."""
        strings = texts.to_strings()
        ids = array("i")
        counts = []
        for start in range(0, len(strings), _TEXT_BATCH_SIZE):
            batch = (
                strings[start : start + _TEXT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                counts.append(len(encoding))
        return Texts(
            np.array(ids, "<i4").view(np.uint8), 4 * lengths_to_offsets(counts)
        )

    def _encode_plain(self, words: Texts) -> Texts:
        """Return packed token ids for words that need no normalisation or splitting (the fast path)."""
        strings = words.to_strings()
        ids = array("i")
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(strings), _TEXT_BATCH_SIZE):
            batch = (
                strings[start : start + _TEXT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return Texts(
            np.array(ids, "<i4").view(np.uint8), 4 * lengths_to_offsets(counts)
        )

    def _encode_new(self, words: Texts) -> pa.Array:
        """Return packed token ids for uncached words, using the fast path where possible."""
        strings = words.to_strings()
        use_fast_path = _is_lowercase_word(strings) & self.has_shortcut
        slow_path_ids = self._encode_whole(
            Texts.of(strings.filter(~use_fast_path))
        ).to_binary()
        fast_path_ids = self._encode_plain(
            Texts.of(strings.filter(use_fast_path))
        ).to_binary()
        return pa.concat_arrays([slow_path_ids, fast_path_ids]).take(
            np.argsort(np.argsort(use_fast_path, stable=True))
        )

    def _encode_by_words(self, texts: Texts) -> Texts:
        data = texts.data.copy()
        letter_mask = np.append(is_letter(data), False)
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        words = Texts(data, texts.offsets).words(
            ~is_space(data), breaks=punct_positions[letter_mask[punct_positions - 1]]
        )
        # Skip uppercase letters followed by a combining mark, as their lowercase forms may compose differently.
        uppercase_starts = words.starts[is_uppercase(data[words.starts])]
        data[uppercase_starts[letter_mask[uppercase_starts + 1]]] |= 32

        dict_encoded = words.to_binary().dictionary_encode()
        packed_ids = Texts.of(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Texts(packed_ids.data, packed_ids.offsets[words.offsets])

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up packed token ids for distinct words, encoding cache misses and caching them within the limits."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(packed_ids, None))
        packed_ids[misses] = self._encode_new(
            Texts.of(distinct_words.take(misses))
        ).to_numpy(zero_copy_only=False)
        cacheable = (
            entry
            for entry in zip(words[misses], packed_ids[misses])
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(cacheable, MAX_CACHED_WORDS - len(self._known)))
        return pa.array(packed_ids, pa.large_binary())


def _is_lowercase_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON definition, so that tasks share its word cache."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
