"""Tests for toxicity scoring and filtering. The toxic examples are synthetic."""

from random import Random

import numpy as np
import pytest

from shelfline.llm.queries import IS_HELD_OUT, read_corpus_table, toxicity_report
from shelfline.llm.toxicity import Dictionaries, ToxicityModel
from tests.helpers import assert_same_rows, data_dir, make_df, collect_sorted_tuples
from tests.llm.corpus import documents, prose

INSULTS = ("grump", "blockhead", "Nitwit!", "oaf")
LABELS_SCHEMA = "doc_id long, toxic int"


def rude(random, words):
    return " ".join(
        f"{prose(random, 30)} {random.choice(INSULTS)}" for _ in range(words // 30)
    )


@pytest.fixture(scope="module")
def labelled():
    random = Random(16)
    return [
        (n, (prose if n % 6 else rude)(random, random.choice([60, 200, 900])))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    labels = [
        *((n, int(n % 6 == 0)) for n in range(300)),
        (0, 0),
        (1, 0),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, [*labelled, (1, None)]),
        make_df(spark, LABELS_SCHEMA, labels),
        max_docs=150,
    )


def test_only_windows_with_toxic_words_have_high_compression_savings():
    words = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    is_toxic_word = np.arange(len(words)) % 32 == 5
    dictionaries = Dictionaries.train(
        words, np.where(is_toxic_word, 0, 50), np.full(len(words), 30), evidence=6.0
    )
    _, savings = dictionaries.savings(np.array([0, len(words)]), words)
    assert np.mean(savings[::2] >= 3) > 0.97 and not np.any(savings[1::2] >= 3)


def test_classifies_unseen_documents(spark, model, labelled):
    docs = documents(spark, labelled[300:])
    clean_docs = model.drop_toxic(docs)
    assert (clean_docs.dtypes, collect_sorted_tuples(clean_docs, "doc_id")) == (
        docs.dtypes,
        [(n,) for n in range(300, 400) if n % 6],
    )


def test_scores_edge_case_rows_and_detects_toxic_suffix_in_long_text(spark, model):
    random = Random(17)
    long_text = prose(random, 200_000)
    toxic_text = rude(random, 300)
    rows = [
        (1, None),
        (2, "?!"),
        (3, toxic_text),
        (3, toxic_text),
        (None, toxic_text),
        (4, long_text),
    ]
    scores = collect_sorted_tuples(
        model.score(documents(spark, [*rows, (5, f"{long_text} {toxic_text}")]))
    )
    assert [(id, round(score)) for id, score in scores] == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 1),
        (None, 1),
    ]
    assert scores[0][1] == 0 and scores[2][1] == scores[3][1] == scores[6][1]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(30)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labelled, labels):
    docs = documents(spark, labelled[:30])
    assert (
        ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
        .drop_toxic(docs)
        .count()
        == 30
    )


def test_holdout_f1_score_on_sample_data(spark):
    folder = data_dir("sf0.1")
    predictions = (
        toxicity_report(spark, folder)
        .where("held_out")
        .join(read_corpus_table(spark, folder, "labels"), "doc_id")
    )
    assert (
        predictions.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.93
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    folder = data_dir("sf0.01")
    read_corpus_table(spark, folder).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = read_corpus_table(spark, folder, "labels")
    flipped = labels.selectExpr(
        "doc_id", f"IF({IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        toxicity_report(spark, str(tmp_path)), toxicity_report(spark, folder)
    )
