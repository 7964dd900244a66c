"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import jobs, jobs_sql
from panelkit.llm.near_duplicates import DocumentMinHash, near_duplicate_groups
from tests.llm.made_up import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    random_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows


def _shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def test_handles_edge_cases_transitive_matches_large_groups_and_shared_passages(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    tokens = words(rng, 200)
    texts = [
        *(
            None,
            "",
            " \n",
            "one",
            "ONE\t",
            "Éa b",
            "éa b",
            "a b c d e f g h",
            "a b c d e f g",
            "x " * 50,
            "x " * 5,
        ),
        *(long_text, replace_random_words(rng, long_text, 100)),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 100, 10)),
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(80)),
        *(f"{passage} {random_text(rng, rng.randint(4, 30))}" for _ in range(120)),
        *[base_text] * 110,
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in texts_by_id.items()}
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in brute_force_components(shingle_sets, 75).items()
    ]

    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:9], (None, base_text)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows, clashing=["node", "buckets", "kept", "root"])
    )
    assert_same_rows(groups_df, [*expected, *expected[:9], (None, 116, None, True)])


@pytest.mark.parametrize("n_words", [10, 40, 1_000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    rng, minhash = random.Random(4), DocumentMinHash()
    texts = [words(rng, n_words + 4) for _ in range(50)]
    prefixes = [text[: n_words // 2 + 4] for text in texts]
    full_signatures, prefix_signatures = (
        minhash.signatures(minhash.shingle_sets(pa.array(map(" ".join, rows))))
        for rows in (texts, prefixes)
    )
    assert np.mean(full_signatures == prefix_signatures) == pytest.approx(0.5, abs=0.03)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicate_documents(spark, sample_dir),
        jobs_sql.NEAR_DUPLICATE_DOCUMENTS,
        sample_dir,
    )
