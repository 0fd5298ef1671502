"""Tests for the corpus pipeline. The toxic examples are synthetic."""

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from shelfline.llm.steps import checkpoint
from shelfline.llm.token_files import TokenFiles
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, prose

CLEAN_DOC_IDS = range(100, 220)
TOXIC_DOC_IDS = range(30)
NEAR_COPY, LEAKING, BLANK = 300, 301, 302


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random = Random(21)
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_text = f"{prose(random, 20)}? {prose(random, 5)}."
    clean_rows = [(id, prose(random, 100), "ab"[id % 2]) for id in CLEAN_DOC_IDS]
    tables = {
        "documents": documents(
            spark,
            [
                *clean_rows,
                clean_rows[5],
                (None, prose(random, 100), "a"),
                (BLANK, None, None),
                *(
                    (id, " oaf ".join(prose(random, 25) for _ in range(4)), "a")
                    for id in TOXIC_DOC_IDS
                ),
                (NEAR_COPY, replace_random_words(random, clean_rows[0][1], 1), "b"),
                (LEAKING, f"{prose(random, 200_000)} {benchmark_text}", "a"),
            ],
        ),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(id, int(id in TOXIC_DOC_IDS)) for id in (*TOXIC_DOC_IDS, *CLEAN_DOC_IDS)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_each_stage_and_writes_remaining_documents(
    spark, folder, tmp_path
):
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = [Counter(row.doc_id for row in docs.select("doc_id").collect())]
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [set(TOXIC_DOC_IDS), {NEAR_COPY, 105}, {LEAKING}]
    assert BLANK not in id_counts[4] and {
        id_counts[4][id] for id in (*CLEAN_DOC_IDS[::2], None)
    } == {2}
    assert sum(id_counts[4][id] for id in CLEAN_DOC_IDS[1::2]) == 60

    report = run(spark, folder, str(tmp_path))
    assert (
        Counter(id for id, in collect_sorted_tuples(report, "doc_id")) == id_counts[4]
    )
    assert TokenFiles(spark, str(tmp_path)).read().count() == id_counts[4].total()


@pytest.mark.parametrize(
    "stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES]
)
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
