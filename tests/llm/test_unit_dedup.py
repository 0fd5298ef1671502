import re
from itertools import groupby
from random import Random

import pytest

from shelfline.llm.queries import PASSAGE_WORDS, repeated_passage_report
from shelfline.llm.unit_dedup import remove_repeated_units
from tests.helpers import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import documents, prose, make_texts

UNIT_BOUNDARY_PATTERNS = {
    "line": r"(?<=\n)",
    "sentence": r"(?<=\n)|(?<=[.!?] )",
    "clause": r"(?<=\n)|(?<=[.!?,;:] )",
}


def brute_force_unit_dedup(texts, unit, min_words):
    seen = set()
    for text in texts:
        units = re.split(UNIT_BOUNDARY_PATTERNS[unit], text)
        unit_stats = []
        for position, unit_text in enumerate(units):
            if words := tuple(re.findall(r"\w+", unit_text.lower())):
                unit_stats.append((words in seen, position, len(words)))
                seen.add(words)
        for is_duplicate, run in groupby(unit_stats, key=lambda entry: entry[0]):
            _, positions, word_counts = zip(*run)
            if is_duplicate and sum(word_counts) >= min_words:
                units[positions[0] : positions[-1] + 1] = [""] * (
                    positions[-1] + 1 - positions[0]
                )
        yield "".join(units)


@pytest.mark.parametrize(
    ("unit", "min_words"), [("line", 1), ("sentence", 4), ("clause", 6)]
)
def test_dedup_matches_brute_force_and_offsets_refer_to_original_text(
    either_session, unit, min_words
):
    random = Random(unit)
    phrases = [prose(random, random.randint(1, 5)) for _ in range(60)]
    texts = [
        "".join(
            random.choice([str, str.upper])(random.choice(phrases))
            + random.choice([". ", ", ", "\n", "!\n--\n", " "])
            for _ in range(random.randint(0, 12))
        )
        for _ in range(80)
    ]
    actual = collect_by_key(
        remove_repeated_units(
            documents(either_session, enumerate(texts)), unit, min_words
        ),
        "doc_id",
    )
    assert [actual[n]["text"] for n in range(len(texts))] == list(
        brute_force_unit_dedup(texts, unit, min_words)
    )
    for n, text in enumerate(texts):
        original = bytearray(text.encode())
        for span in reversed(actual[n]["removed"]):
            del original[span["start"] : span["end"]]
        assert original.decode() == actual[n]["text"]


def test_paragraphs_end_at_blank_lines(spark):
    docs = documents(
        spark, [(1, "One\ntwo\n\nThree"), (2, "Three\nfour\r\n \r\none  TWO.")]
    )
    assert collect_sorted_tuples(
        remove_repeated_units(docs, "paragraph"), "doc_id", "text"
    )[1] == (2, "Three\nfour\r\n \r\n")


def test_rank_takes_precedence_over_doc_id(spark):
    docs = documents(
        spark, [(1, "same", None), (2, "same", "7"), (3, "same", "5"), (4, "same", "5")]
    )
    assert collect_sorted_tuples(
        remove_repeated_units(docs, rank="source").where("text <> ''"), "doc_id"
    ) == [(3,)]


def test_removes_inline_duplicate_passage_and_keeps_short_common_phrase(spark):
    random = Random(3)
    passage = " ".join(f"{prose(random, 7)}," for _ in range(8))
    texts = [
        f"{prose(random, 20)} {middle} {prose(random, 20)}.\nRead more."
        for middle in (passage, passage, "")
    ]
    cleaned = remove_repeated_units(
        documents(spark, enumerate(texts)), "clause", PASSAGE_WORDS
    )
    assert collect_sorted_tuples(cleaned.selectExpr("doc_id", "size(removed)")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_report_removes_exact_passage_regardless_of_clause_boundaries(spark, tmp_path):
    random, texts, expected = Random(5), [], []
    for clause_lengths in [
        (16, 24, 16),
        (30, 30),
        (51,),
        (28, 3, 28),
        (5, 20, 20, 6),
        (PASSAGE_WORDS,),
        (PASSAGE_WORDS - 1,),
    ]:
        passage = ", ".join(prose(random, words) for words in clause_lengths)
        prefix = f"{prose(random, 9)} İẞ — "
        texts += [
            f"{prose(random, 9)} one {passage} two.",
            f"{prefix}{passage} three {prose(random, 9)}.",
        ]
        span = {"start": len(prefix.encode()), "end": len((prefix + passage).encode())}
        expected += [[], [span] if sum(clause_lengths) >= PASSAGE_WORDS else []]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_key(repeated_passage_report(spark, str(tmp_path)), "doc_id")
    assert [actual[n]["removed_spans"] for n in range(len(texts))] == expected


@pytest.mark.parametrize("width", [2, PASSAGE_WORDS])
def test_passages_match_brute_force(strained, width):
    random = Random(width)
    passages = [prose(random, 90).split() for _ in range(6)] + [
        ["la"] * 90,
        ["do", "ré", "mi"] * 30,
    ]
    texts = [
        [
            word
            for words in random.choices(passages, k=n % 4)
            for word in words[random.randrange(50) : random.randrange(90)]
        ]
        for n in range(120)
    ]
    seen, expected = set(), {}
    for n, words in reversed(list(enumerate(texts))):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        expected[n] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    separators = [" ", " ", " ", ", ", "\n", " — "]
    rows = [
        (n, "".join(word + random.choice(separators) for word in words) or None)
        for n, words in enumerate(texts)
    ]
    cleaned = remove_repeated_units(
        documents(strained, rows * 2), "clause", 10**6, "-doc_id", passage_words=width
    )
    actual = [
        (n, re.findall(r"\w+", text))
        for n, text in collect_sorted_tuples(cleaned, "doc_id", "text")
    ]
    assert sorted(actual) == sorted([*expected.items()] * 2)


def test_word_offsets_refer_to_original_bytes():
    # The byte strings are deliberately malformed UTF-8.
    texts = make_texts("İẞ—Ⱥx “é”", None, b"a\x80\x80b\xe2\x82", b"\xacc")
    _, starts, ends = texts.plain_word_ranges()
    assert texts.excerpts(starts, ends).to_strings().to_pylist() == [
        "İẞ",
        "Ⱥx",
        "é",
        "a",
        "b",
        "c",
    ]


def test_keeps_texts_shorter_than_passage_length(spark):
    for rows in ([], [(1, None)], [(1, "--")], [(1, "a b"), (2, "a b")]):
        cleaned = remove_repeated_units(
            documents(spark, rows), "clause", 3, passage_words=3
        )
        assert collect_sorted_tuples(cleaned) == [
            (id, text or "", []) for id, text in rows
        ]


def test_handles_edge_case_rows(spark):
    long_line = prose(Random(4), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\na"),
        (3, "a\na"),
        (3, "b"),
        (None, "b\nc"),
        (4, f"{long_line}\n{long_line}"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_units(documents(spark, rows)), "doc_id", "text"
    ) == [
        (1, ""),
        (2, ""),
        (3, "a\n"),
        (3, "a\n"),
        (3, "b"),
        (4, f"{long_line}\n"),
        (None, "c"),
    ]
    for unit in ("paragraph", "clause"):
        assert collect_sorted_tuples(
            remove_repeated_units(documents(spark, rows[:1]), unit)
        ) == [(1, "", [])]
    assert remove_repeated_units(documents(spark, [])).count() == 0
