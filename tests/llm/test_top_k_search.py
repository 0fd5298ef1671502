from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.queries import best_matching_vectors
from shelfline.llm.statements import BEST_MATCHING_VECTORS
from shelfline.llm.top_k_search import ImpactIndex, quantise, search_top_k
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    data_dir,
    make_df,
    collect_sorted_tuples,
)
from tests.llm.corpus import run_statement


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scored = [
            (-sum(map(int.__mul__, vectors[query_id], candidate)), id)
            for id, candidate in vectors.items()
            if id != query_id
        ]
        yield from (
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(sorted(scored)[:k], start=1)
        )


def create_embeddings_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows).selectExpr(
        "*", "1 AS vector", "2 AS x"
    )


@settings(max_examples=150)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 400),
    width=st.integers(1, 9),
    bits=st.integers(0, 29),
)
def test_index_search_matches_brute_force(seed, count, width, bits):
    random = np.random.default_rng(seed)
    vectors = random.integers(
        1 - 2**bits, 2**bits, (count, width)
    ) >> random.integers(0, 4, (count, 1))
    ids = random.permutation(count)
    actual = ImpactIndex(ids, vectors).search(ids[:5], vectors[:5], k=3)
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:5].tolist(), 3
    )
    assert actual.T.tolist() == [
        [query_id, id, score] for query_id, _, id, score in expected
    ]


def test_most_vectors_are_pruned_before_rescoring():
    vectors = np.random.default_rng(0).normal(0, 8, (4000, 64)).astype(np.int64)
    is_candidate, _ = ImpactIndex(np.arange(4000), vectors).possible_members(
        vectors[:20], k=10
    )
    assert is_candidate.mean() < 0.07


def test_tiled_search_handles_ties_and_edge_case_vectors(either_session):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).normal(0, 0.1, (120, 6)).tolist())
    )
    valid_vectors |= {id: valid_vectors[0] for id in range(120, 180)} | {
        -20: [0.0] * 6,
        200: [0.3],
        220: [],
        221: [0.1] * 9,
    }
    invalid_rows = [
        (240, None),
        (260, [1.0, None]),
        (280, [NAN]),
        (300, [INF]),
        (320, [1e300]),
        (None, [1.0]),
    ]
    vectors = quantise(
        create_embeddings_df(
            either_session,
            [
                *valid_vectors.items(),
                (7, valid_vectors[7]),
                (200, [0.2]),
                *invalid_rows,
            ],
        ),
        64,
    )
    quantised = {
        id: [floor(64 * x) for x in vector] for id, vector in valid_vectors.items()
    }
    actual = search_top_k(vectors.where("vec_id % 5 = 0"), vectors, k=20, tile_rows=30)
    assert sorted(collect_sorted_tuples(actual)) == sorted(
        brute_force_top_k(quantised, [id for id in quantised if id % 5 == 0], 20)
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = quantise(
        create_embeddings_df(spark, [(id, [-1.0]) for id in range(count)]), 2
    )
    assert collect_sorted_tuples(search_top_k(vectors, vectors, k=20)) == (
        [(0, 1, 1, 4), (1, 1, 0, 4)] if count == 2 else []
    )


def test_report_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        best_matching_vectors(spark, folder),
        run_statement(BEST_MATCHING_VECTORS, folder),
    )
