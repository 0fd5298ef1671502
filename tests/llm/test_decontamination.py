from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.block_max_wand import BlockMaxIndex
from shelfline.llm.decontamination import (
    LeakThresholds,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from shelfline.llm.queries import contamination_report, read_corpus_table
from tests.helpers import (
    data_dir,
    plan_of,
    collect_records,
    make_df,
    collect_sorted_tuples,
)
from tests.llm.corpus import documents, replace_random_words, prose

ITEM_SCHEMA = "item_id long, question string, answer string"


def collect_leaked_pairs(leaks_df):
    return {
        (row["doc_id"], leak["item_id"])
        for row in collect_records(leaks_df)
        for leak in row["leaks"]
    }


@settings(max_examples=150)
@given(
    seed=st.integers(0, 999), entries=st.integers(1, 70), threshold=st.floats(0.05, 4)
)
def test_retrieval_matches_brute_force_scoring(seed, entries, threshold):
    rng = np.random.default_rng(seed)
    impacts = rng.random((30, entries)) * (rng.random((30, entries)) < 0.3)
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    queries = rng.random((20, len(index.vocabulary))) < rng.random((20, 1))
    hits = index.retrieve(
        lengths_to_offsets(queries.sum(axis=1)), np.nonzero(queries)[1], threshold
    )
    scores = queries @ impacts[index.vocabulary]
    assert len(hits) == np.count_nonzero(scores >= threshold)
    assert {hit[:2]: hit[2] for hit in hits} == pytest.approx(
        {
            position: score
            for position, score in np.ndenumerate(scores)
            if score >= threshold
        }
    )


@pytest.mark.parametrize("words_per_shard", [10**6, 700])
def test_detects_leaks_at_any_position_without_false_positives(
    strained, words_per_shard
):
    rng = Random(12)
    items = [
        (n, prose(rng, rng.choice([6, 20, 50, 150])), prose(rng, rng.choice([3, 15])))
        for n in range(25)
    ]
    texts, expected_leaks = [], set()
    for item_id, question, answer in items:
        words = f"{question} {answer}".split()
        positives = [
            f"{question}? {answer}",
            "  ".join(words).upper(),
            replace_random_words(rng, " ".join(words), len(words) // 25),
        ]
        negatives = [" ".join(words[::-1]), " ".join(words[:7]), ""]
        expected_leaks |= {(len(texts) + n, item_id) for n in range(len(positives))}
        texts += [
            f"{prose(rng, rng.randint(0, 200))} {snippet} {prose(rng, rng.randint(0, 70))}"
            for snippet in positives + negatives
        ]
    docs = documents(strained, enumerate(texts))
    items = make_df(strained, ITEM_SCHEMA, items)
    assert (
        collect_leaked_pairs(find_leaks(docs, items, words_per_shard=words_per_shard))
        == expected_leaks
    )
    assert drop_contaminated(
        docs, items, words_per_shard=words_per_shard
    ).count() == len(texts) - len(expected_leaks)


def test_question_and_answer_are_verified_separately(spark):
    question = prose(Random(13), 15)
    answer = prose(Random(14), 40)
    docs = documents(spark, enumerate([question, answer, f"{question} {answer}"]))
    leaks = find_leaks(
        docs, make_df(spark, ITEM_SCHEMA, [(9, question, answer)])
    ).selectExpr("doc_id", "inline(leaks)")
    assert collect_sorted_tuples(leaks) == [
        (0, 9, 1.0, 1.0, 0.0),
        (1, 9, 1.0, 0.0, 1.0),
        (2, 9, 1.0, 1.0, 1.0),
    ]


def test_long_exact_match_is_flagged_regardless_of_overlap_and_score(spark):
    rng = Random(16)
    questions = [prose(rng, 59), prose(rng, 300)]
    quoted_spans = [(0, 17, 25), (1, 80, 140), (1, 54, 13), (1, 287, 13), (1, 54, 12)]
    texts = [
        f"{prose(rng, 120)} begin {' '.join(questions[item_id].split()[start:start + length])}"
        for item_id, start, length in quoted_spans
    ]
    # This document continues the last quoted span, but matches must not cross document boundaries.
    texts.append(" ".join(questions[1].split()[66:72]))
    docs = documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, question, "") for item_id, question in enumerate(questions)],
    )
    leaks = find_leaks(docs, items).selectExpr("doc_id", "inline(leaks)")
    leaks = collect_sorted_tuples(
        leaks, "doc_id", "item_id", "question_overlap", "score"
    )
    assert [leak[:3] for leak in leaks] == [
        (0, 0, 25 / 59),
        (1, 1, 140 / 300),
        (2, 1, 13 / 300),
        (3, 1, 13 / 300),
    ]
    assert leaks[1][3] == 1 and 0 < leaks[2][3] < LeakThresholds().score


def test_scores_requested_entries_without_threshold():
    rng = np.random.default_rng(17)
    impacts = rng.random((30, 40)) * (rng.random((30, 40)) < 0.3)
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    terms = np.arange(0, 30, 3)
    assert index.scores(terms, np.arange(40)) == pytest.approx(
        impacts[index.vocabulary[terms]].sum(axis=0)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = Random(15)
    text = prose(rng, 30)
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, text, None),
            (1, text, None),
            (2, None, None),
            (3, "yes", ""),
            (None, "", text),
        ],
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "yes"),
            (4, text),
            (4, text),
            (None, text),
            (5, f"{prose(rng, 300_000)} {text}"),
        ],
    )
    assert collect_sorted_tuples(
        find_leaks(docs, items), "doc_id", "leaks.item_id"
    ) == [
        (1, []),
        (2, []),
        (3, []),
        *((doc_id, [None, 1]) for doc_id in (4, 4, 5, None)),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.dtypes, collect_sorted_tuples(clean_docs, "doc_id")) == (
        docs.dtypes,
        [(1,), (2,), (3,)],
    )
    assert collect_leaked_pairs(find_leaks(docs, items.limit(0))) == set()
    assert find_leaks(docs.limit(0), items).count() == 0


def test_splits_last_sentence_of_multi_sentence_text_as_answer(spark):
    benchmark = make_df(
        spark,
        "item_id long, text string",
        [(1, "One. Two?\nThree."), (2, "Only one. "), (3, None)],
    )
    assert collect_sorted_tuples(split_questions_and_answers(benchmark)) == [
        (1, "One. Two?\n", "Three."),
        (2, "Only one. ", ""),
        (3, None, None),
    ]


def test_report_matches_substring_search_without_shuffle(spark):
    folder = data_dir("sf0.01")
    report = contamination_report(spark, folder)
    items = collect_sorted_tuples(read_corpus_table(spark, folder, "benchmark"))
    docs = collect_sorted_tuples(read_corpus_table(spark, folder), "doc_id", "text")
    assert "Exchange" not in plan_of(report)
    assert collect_leaked_pairs(report) == {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text.lower() in text.lower()
    }
