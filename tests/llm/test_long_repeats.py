import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import phrase_matches
from shelfline.llm.long_repeats import (
    _find_long_matches,
    _chunk_with_bounded_keys,
    remove_long_repeats,
)
from shelfline.llm.queries import long_repeat_report, read_corpus_table
from shelfline.llm.run_length_index import RunLengthIndex
from shelfline.llm.steps import select_keyed_texts
from tests.helpers import data_dir, collect_records, collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, prose, make_texts


def brute_force_substring_dedup(rows, window):
    """Yield the document ID, byte length, retained bytes and removed ranges for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), retained, tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        )


def assert_matches_brute_force(session, rows, window, **options):
    actual = collect_records(
        remove_long_repeats(documents(session, rows), window, **options)
    )
    assert Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            row["kept"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
        )
        for row in actual
    ) == Counter(brute_force_substring_dedup(rows, window))


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.text("ab\0ÿ", min_size=1, max_size=25).map(
            lambda text: text.encode("latin-1")
        ),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert list(RunLengthIndex.of(make_texts(*texts)).matching_statistics()) == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]


def test_duplicate_texts_do_not_increase_run_count():
    text = prose(Random(0), 100)
    assert len(RunLengthIndex.of(make_texts(*[text] * 50)).heads) == len(
        RunLengthIndex.of(make_texts(text)).heads
    )


def test_indexed_symbol_count_is_under_half_of_chunk_bytes(monkeypatch):
    text = prose(Random(3), 100).encode()
    indexed_sizes = []
    build_index = RunLengthIndex.of
    monkeypatch.setattr(
        RunLengthIndex,
        "of",
        lambda texts: indexed_sizes.append(len(texts.data)) or build_index(texts),
    )
    [matches] = _find_long_matches(
        iter(
            [pa.record_batch({"key": [1], "digest": [1], "text": [text], "count": [2]})]
        ),
        400,
    )
    assert set(zip(matches["offset"], matches["length"])) == {(0, len(text))}
    assert 0 < sum(indexed_sizes) < len(text) / 2


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("window", [8, 30, 90])
def test_phrase_matches_are_byte_exact(monkeypatch, window, colliding):
    if colliding:
        monkeypatch.setattr(
            phrase_matches,
            "_window_hashes",
            lambda data, starts, _: data[starts].astype(np.uint64),
        )
    for random in map(Random, range(60)):
        base = random.choice(
            [
                prose(random, 50).encode(),
                random.randbytes(300),
                random.randbytes(5) * 60,
                bytes(300),
            ]
        )
        texts = [
            b"".join(
                base[
                    (start := random.randrange(300)) : start
                    + random.randint(1, 3 * window)
                ]
                for _ in range(num_parts)
            )
            for num_parts in random.choices([1, 2, 3], k=6)
        ]
        windows = [
            text[start : start + window] for text in texts for start in range(len(text))
        ]
        counts = Counter(ngram for ngram in windows if len(ngram) == window)
        assert list(
            phrase_matches.repeated_window_mask(make_texts(*texts), window)
        ) == [counts[ngram] > 1 for ngram in windows]


def test_edge_case_rows_match_brute_force(either_session):
    random = Random(1)
    base = prose(random, 300)
    passage = "x" + prose(random, 200).encode("ascii", "ignore").decode()
    assert_matches_brute_force(
        either_session,
        [
            (1, base),
            (2, replace_random_words(random, base, 3)),
            (3, None),
            (4, ""),
            (5, "short"),
            (6, "short"),
            (7, f"<{passage[:400]}>"),
            (8, f"({passage[:400]})"),
            (9, f"<{passage[401:800]}>"),
            (10, passage[401:800]),
            (11, "a" * 400),
            (12, "b" * 401),
            (13, "é✓" * 3000),
            (14, passage[:200]),
            (15, passage[200:400]),
            (16, duplicate_text := prose(random, 90)),
            (16, duplicate_text),
            (16, prose(random, 90)),
            (None, base[100:700]),
            (
                17,
                f"{(repeated_passage := prose(random, 90))} {prose(random, 200_000)} {repeated_passage}",
            ),
        ],
        400,
    )


def test_hot_key_is_split_without_losing_matches(strained):
    random = Random(2)
    line = prose(random, 8)
    rows = [(n, f"{prose(random, 12)} {line} {prose(random, 12)}") for n in range(400)]
    assert_matches_brute_force(strained, rows, 60, key_bytes=2000)
    chunks = (
        _chunk_with_bounded_keys(
            select_keyed_texts(documents(strained, rows)), 60, 2000
        )
        .select("key", "text")
        .distinct()
    )
    assert (
        chunks.selectExpr("key", "length(text) AS n")
        .groupBy("key")
        .sum("n")
        .groupBy()
        .max()
        .first()[1]
        <= 2000
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 400)


def test_report_matches_brute_force_on_sample_data(spark):
    folder = data_dir("sf0.001")
    assert set(collect_sorted_tuples(long_repeat_report(spark, folder))) == {
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, retained, spans in brute_force_substring_dedup(
            collect_sorted_tuples(read_corpus_table(spark, folder), "doc_id", "text"),
            400,
        )
    }
