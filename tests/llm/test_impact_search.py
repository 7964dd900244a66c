"""Test exact top-k inner product search against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelkit.llm import jobs, jobs_sql
from panelkit.llm.impact_search import ImpactIndex, to_fixed_point, top_inner_products
from panelkit.operators.columns import create_small_df
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 6)),
        elements=st.integers(-900, 900),
    )
)
@settings(deadline=None)
def test_single_shard_matches_brute_force(vectors):
    ids, scores = ImpactIndex.build(np.arange(len(vectors)), vectors).search(
        vectors[0], 3, own_id=0
    )
    expected = sorted(
        (-(vectors[row] @ vectors[0]), row) for row in range(1, len(vectors))
    )[:3]
    assert list(zip(-scores, ids, strict=True)) == expected


def test_early_termination_skips_lowest_impact_postings():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-100, 100, (2_000, 16))
    vectors[:5] = 400 + rng.integers(-9, 9, (5, 16))
    index = ImpactIndex.build(np.arange(len(vectors)), vectors)
    for segment in np.flatnonzero(np.abs(index.impacts) == index.step):
        index.postings[segment] = None
    assert sorted(index.search(vectors[0], 4, own_id=0)[0]) == [1, 2, 3, 4]


def test_handles_ties_and_invalid_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(12)
    valid_vectors = dict(
        enumerate(rng.normal(size=(200, 8)).astype(np.float32).tolist(), start=-20)
    )
    valid_vectors |= dict.fromkeys(range(200, 300), valid_vectors[0]) | {
        300: [0.0] * 8,
        301: [],
        310: [1.5, -2.0],
    }
    invalid_rows = [
        (320, None),
        (330, [None] * 8),
        (340, [math.nan] * 8),
        (350, [-math.inf] * 8),
        (None, [9.0] * 8),
    ]
    df = create_small_df(
        spark, [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows], SCHEMA
    )
    vectors = to_fixed_point(df.selectExpr("*", "1 AS score", "1 AS shard"))
    result_df = top_inner_products(
        vectors,
        vectors.where("vec_id % 10 = 0"),
        5,
        shard_postings=700,
        block_queries=12,
    )

    quantized = {
        key: [math.floor(1024 * x) for x in vector]
        for key, vector in valid_vectors.items()
    }
    expected = []
    for query_id in (key for key in quantized if key % 10 == 0):
        scores = {
            key: sum(
                a * b for a, b in zip(quantized[query_id], quantized[key], strict=False)
            )
            for key in quantized
        }
        top_ids = sorted(
            set(quantized) - {query_id}, key=lambda key: (-scores[key], key)
        )[:5]
        expected += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_ids, start=1)
        ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("n_vectors", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 1024 * 1024)])]
)
def test_handles_fewer_than_k_vectors(spark, n_vectors, expected):
    vectors = to_fixed_point(
        create_small_df(spark, [(i, [1.0]) for i in range(n_vectors)], SCHEMA)
    )
    assert_same_rows(
        top_inner_products(vectors, vectors.where("vec_id = 0"), shard_postings=1),
        expected,
    )
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()


def test_matches_reference_sql_on_sample_embeddings(spark, sample_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, sample_dir),
        jobs_sql.NEAREST_EMBEDDINGS,
        sample_dir,
    )
