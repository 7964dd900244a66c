"""Tests for column, join, cleaning and encoding operators against hand-computed values."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelkit.errors import DataCheckError
from panelkit.functions import series
from panelkit.operators import columns, dedup, evaluation, joins, outliers, profile
from panelkit.operators.columns import create_small_df
from panelkit.operators.series_summary import summarize_series
from tests.support import assert_same_rows, collect_rows


def _make_amounts_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def test_selects_columns_by_name_and_type(spark):
    df = create_small_df(
        spark, [], "card_total double, card_name string, loan_total bigint, Card_x int"
    )
    assert columns.filter_column_names(df.columns, prefix="card", without=["name"]) == [
        "card_total"
    ]
    assert columns.filter_column_names(
        df.columns, containing=["n", "l"], suffix="total"
    ) == ["loan_total"]
    assert columns.columns_of_type(df, NumericType) == [
        "card_total",
        "loan_total",
        "Card_x",
    ]


def test_drop_columns_raises_on_unknown_column(spark):
    with pytest.raises(KeyError, match="typo"):
        columns.drop_columns(spark.range(1), ["typo"])


def test_derived_columns_use_original_values(spark):
    swapped = columns.with_sql_columns(
        create_small_df(spark, [(1, 2)], "a int, b int"),
        {"a": "b", "b": "a", "c.d": "a"},
    )
    assert swapped.first().asDict() == {"a": 2, "b": 1, "c.d": 1}


def test_joins_handle_overlapping_columns(spark):
    left = create_small_df(
        spark, [(1, "l", 5), (2, "l", 6)], "k int, v string, own int"
    )
    right = create_small_df(spark, [(1, "r")], "k int, v string")
    joined = joins.join_with_suffixes(left, right, ["k"], "left")
    assert joined.columns == ["k", "v_x", "own", "v_y"]
    assert_same_rows(joined, [(1, "l", 5, "r"), (2, "l", 6, None)])
    assert joins.drop_overlapping_columns(left, right, ["k"]).columns == ["k", "own"]
    assert_same_rows(joins.join_lookup(left, right, ["k"]), [(1, 5, "r"), (2, 6, None)])


def test_has_at_most_rows_is_exact(spark):
    assert joins.has_at_most_rows(spark.range(10), 10)
    assert not joins.has_at_most_rows(spark.range(11), 10)


def test_deduplication_strategies_and_uniqueness_check(spark):
    df = create_small_df(
        spark, [("k", 2, 5, 2), ("k", 1, None, 1)], "key string, seq int, a int, b int"
    )
    assert collect_rows(dedup.keep_first(df, ["key"], ["seq"])) == [("k", 1, None, 1)]
    assert collect_rows(dedup.first_non_null(df, ["key"], "seq", ["a", "b"])) == [
        ("k", 5, 1)
    ]
    with pytest.raises(DataCheckError, match="one row per key"):
        dedup.require_unique(df, ["key"])
    with pytest.raises(DataCheckError, match="twice"):
        dedup.require_unique(df.select("seq", "a", "a"), ["seq"])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-5, *[0] * 14, 100, None], [*[0] * 15, 75, None]),
        ([100, 101, 102], [3, 3, 3]),
        ([9, None], [9, None]),
    ],
)
def test_sigma_cap_is_not_offset_by_mean(spark, values, expected):
    df = _make_amounts_df(spark, values)
    assert_same_rows(
        outliers.sigma_bounds(df, {"x": 0}).clip(df), _make_amounts_df(spark, expected)
    )


def test_drop_below_then_cap_excludes_floor_values_when_computing_cap(spark):
    capped = outliers.drop_below_then_cap(
        _make_amounts_df(spark, [-5, 0, 100, 101, 102, None]), {"x": 0}
    )
    assert_same_rows(capped, _make_amounts_df(spark, [0, 3, 3, 3]))


def test_cap_statistics_include_rows_dropped_by_later_columns(spark):
    df = create_small_df(
        spark, [(100, 7), (101, -1), (102, None), (-1, 8)], "x double, y double"
    )
    assert collect_rows(outliers.drop_below_then_cap(df, {"x": 0, "y": 0})) == [(3, 7)]


def test_narrows_only_integer_valued_columns_that_fit_bigint(spark):
    rows = [(1.0, 1.0, None, 2.0**63, -(2.0**63)), (None, 1.5, None, 1.0, 1.0)]
    narrowed = profile.narrow_types(
        create_small_df(spark, rows, "a double, b double, c double, d double, e double")
    )
    assert [dtype for _, dtype in narrowed.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "double",
        "bigint",
    ]
    assert collect_rows(narrowed) == rows


def test_vectorized_summaries_match_sql_expressions(spark):
    rng = np.random.default_rng(2)
    choices = [None, 0.0, 0.1, 0.1, 7.5, -3.0, 1e9]
    rows = [
        ([choices[n] for n in rng.integers(0, len(choices), length % 10)],)
        for length in range(200)
    ]
    df = create_small_df(spark, rows, "nominal array<double>").selectExpr(
        "*", "transform(nominal, x -> x / 4) AS real"
    )
    inputs = [
        F.expr(f"transform(nominal, x -> {element_sql})")
        for element_sql in ("array(x)", "4D", "1")
    ]
    first_values = f"array({series.first_non_null_element('nominal')}, {series.first_non_null_element('real')})"
    expected = F.expr(
        f"concat({first_values}, {series.statistics('nominal')}, {series.statistics('real')})"
    )
    for udf_result, sql_result in df.select(
        summarize_series(*inputs, floors=[None], caps=[None]), expected
    ).collect():
        assert udf_result == pytest.approx(sql_result)


def test_tied_scores_in_deciles_and_roc(spark):
    rows = [(1, 0.1, 0), (2, 0.4, 0), (3, 0.4, 1), (4, 0.8, 1)]
    scores = create_small_df(spark, rows, "id int, score double, outcome int")
    deciles = evaluation.score_deciles(scores, [], "id").select(
        "id", "percentile", "decile", "sort_position"
    )
    assert_same_rows(
        deciles, [(1, 25.0, 8, 4), (2, 62.5, 4, 2), (3, 62.5, 4, 3), (4, 100.0, 1, 1)]
    )
    assert collect_rows(evaluation.roc_auc(scores)) == [(2, 2, 0.875)]
    expected_curve = [
        (0, None, 0, 0, 0),
        (1, 0.8, 0, 0.5, 0),
        (2, 0.4, 0.5, 1, 0.375),
        (3, 0.1, 1, 1, 0.875),
    ]
    assert sorted(collect_rows(evaluation.roc_curve(scores))) == expected_curve


def test_roc_curve_drops_collinear_points_across_buckets(spark):
    scores = spark.range(10_000).selectExpr(
        "double(id div 2) AS score", "int(id % 2) AS outcome"
    )
    curve = evaluation.roc_curve(scores).select("point_no", "threshold", "area")
    assert_same_rows(curve, [(0, None, 0.0), (1, 4999.0, 0.5 / 5000**2), (2, 0.0, 0.5)])
