"""Approximate jobs must stay within their stated error bounds of the exact result."""

import numpy as np
import pandas as pd
import pytest

from panelkit.plans import profiling, scores
from panelkit.schema import DATA_COLUMNS, NUMERIC_COLUMNS
from tests.support import pairwise_auc


def test_approx_distinct_counts(spark, data_dir):
    panel = pd.read_parquet(f"{data_dir}/client_months.parquet")
    actual = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(DATA_COLUMNS)
    for name, n_values, estimate in actual:
        assert n_values == panel[name].count()
        assert estimate == pytest.approx(panel[name].nunique(), rel=0.05, abs=2)


def test_approx_distinct_counts_on_empty_input(spark, empty_dir):
    assert {
        tuple(row[1:])
        for row in profiling.approx_distinct_counts(spark, empty_dir).collect()
    } == {(0, 0)}


def test_approx_quantiles(spark, data_dir):
    by_month = pd.read_parquet(f"{data_dir}/client_months.parquet").groupby("month")[
        list(NUMERIC_COLUMNS)
    ]
    actual = profiling.approx_quantiles(spark, data_dir).toPandas().sort_values("pct")
    assert len(actual) == 5 * (by_month.count() > 0).sum().sum()
    for (month, name), estimates in actual.groupby(["month", "column_name"]):
        values = by_month.get_group(month)[name].dropna().to_numpy()
        assert estimates["estimate"].is_monotonic_increasing
        for row in estimates.itertuples():
            assert row.n_values == len(values) and row.estimate in values
            assert (values < row.estimate).sum() <= (row.pct + 1) / 100 * len(
                values
            ) + 1
            assert (values <= row.estimate).sum() >= (row.pct - 1) / 100 * len(
                values
            ) - 1


def test_approx_roc_auc(spark, data_dir):
    score_log = pd.read_parquet(f"{data_dir}/model_scores.parquet").query(
        "score.notna() and outcome in (0, 1)"
    )
    groups = score_log.groupby(["model_name", "split_name"])
    actual = scores.approx_roc_auc(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for model, split, n_positive, n_negative, estimate in actual:
        group = groups.get_group((model, split))
        assert (n_positive, n_negative) == (
            (group["outcome"] == 1).sum(),
            (group["outcome"] == 0).sum(),
        )
        if n_positive and n_negative:
            assert estimate == pytest.approx(
                pairwise_auc(group["score"], group["outcome"]), abs=0.006
            )
        else:
            assert estimate is None


def test_approx_score_deciles(spark, data_dir):
    actual = scores.approx_score_deciles(spark, data_dir).toPandas()
    assert (
        len(actual)
        == pd.read_parquet(f"{data_dir}/model_scores.parquet")["score"].count()
    )
    for _, group in actual.sort_values("score").groupby(["model_name", "split_name"]):
        percentile, tolerance = 100 * group["score"].rank(pct=True), 1 + 100 / len(
            group
        )
        min_decile, max_decile = (
            11 - np.ceil(bound / 10)
            for bound in (percentile + tolerance, percentile - tolerance)
        )
        assert group["decile"].between(min_decile, max_decile).all()
        assert (
            group["decile"].between(1, 10).all()
            and group["decile"].is_monotonic_decreasing
        )
        assert (group.groupby("score")["decile"].nunique() == 1).all()
