"""Test source mixing against hand-computed targets, and the knapsack solver against exhaustive search."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import jobs
from panelkit.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    fit_budget,
    plan_mix,
    assign_cyclic_weights,
)
from panelkit.operators.columns import create_small_df
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None)
def test_knapsack_matches_exhaustive_search(length_counts, target):
    lengths, counts = np.array(length_counts).T
    selected_counts = bounded_knapsack(
        lengths, counts, target, np.random.default_rng(0)
    )
    feasible_sums = {
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        feasible_sums, key=lambda total: (abs(total - target), total)
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts * 0.37) + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget and np.allclose(
        selected_counts / counts, 0.37, atol=0.001
    )


def test_redistributes_budget_until_no_cap_is_exceeded(spark):
    # The four sources have 100, 200, 500 and 200 words, weights 5, 2, 1 and 5, and a total budget of 1500. The first and
    # last are capped at 200 and 400. Of the remaining 900, the second's 600 is capped at 400, leaving 500 for the third.
    sources = ["B"] * 10 + ["a"] * 20 + ["é"] * 50 + [None] * 20
    rows = [(i, "word\t" * 10, source) for i, source in enumerate(sources)]
    df = create_small_df(spark, [*rows, (100, None, "B"), (101, " ", None)], SCHEMA)
    plan = plan_mix(df, assign_cyclic_weights(df, (5, 2, 1)))
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    expected = [
        ("B", 100, 200.0, 200),
        ("a", 200, 400.0, 400),
        ("é", 500, 500.0, 500),
        (None, 200, 400.0, 400),
    ]
    assert_same_rows(totals, expected)
    assert_same_rows(plan.where("doc_id >= 100").select("size", "copies"), [(0, 0)] * 2)


def test_handles_skewed_lengths_edge_cases_and_repartitioning(spark):
    rng = random.Random(10)
    rows = [
        (i, "w " * (7 if i % 3 else rng.randint(1, 90)), rng.choice("aab"))
        for i in range(900)
    ]
    rows += [
        rows[0],
        (None, "no id", "a"),
        (900, "w " * 4_000, "b"),
        (901, None, "empty"),
        (902, "w", "unweighted"),
    ]
    df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS copies", "'x' AS size", "'x' AS epoch"
    )
    weights = create_small_df(
        spark, [("a", 3), ("b", 2), ("empty", 1)], "source string, weight int"
    )
    plan = plan_mix(df, weights)
    assert_same_rows(plan_mix(df.repartition(5), weights), plan)

    totals = plan.groupBy("source", "target").sum("taken").collect()
    assert all(n_words == round(target) for _, target, n_words in totals)
    mixed_rows = apply_mix(df, plan).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == sum(
        n_words for _, _, n_words in totals
    )
    assert {(row.source, row.epoch, row.copies) for row in mixed_rows} == set(
        product("ab", (1, 2), "x")
    )


def test_handles_empty_input(spark):
    df = create_small_df(spark, [], SCHEMA)
    assert plan_mix(df, assign_cyclic_weights(df, (1,))).isEmpty()


def test_meets_word_count_targets_on_sample_corpus(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).toPandas()
    totals = plan.groupby("source").agg({"target": "first", "taken": "sum"})
    assert totals["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (totals["taken"] - totals["target"]).abs().max() <= 0.5 and (
        plan["taken"] <= 2 * plan["size"]
    ).all()
