"""Operators that distribute a single group across tasks must match a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from panelkit.operators.group_stats import attach_group_stats
from panelkit.operators.missing import fill_forward
from panelkit.operators.ordering import (
    RangeBuckets,
    with_row_numbers,
    with_running_sums,
    with_tied_ranks,
)
from panelkit.operators.quantiles import summarize
from tests.support import assert_same_rows

N_ROWS = 12_000


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return skewed data: one group has half the rows, `value` is 0 in a third, and `rare` is almost always null."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "id": rng.permutation(N_ROWS) + 2**62,
            "group": np.where(
                rng.random(N_ROWS) < 0.5, 20, rng.integers(0, 40, N_ROWS)
            ),
            "day": rng.integers(0, 3, N_ROWS),
            "value": np.where(
                rng.random(N_ROWS) < 1 / 3, 0.0, rng.normal(0, 50, N_ROWS).round(1)
            ),
            "rare": np.where(rng.random(N_ROWS) < 0.0005, rng.random(N_ROWS), np.nan),
            "patchy": np.where(
                rng.random(N_ROWS) < 0.6, rng.integers(0, 9, N_ROWS), np.nan
            ),
        }
    )


@pytest.fixture(scope="module")
def df(spark, frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for part in range(3):
        frame[part::3].to_parquet(folder / f"{part}.parquet", index=False)
    return spark.read.parquet(str(folder))


def test_range_buckets_are_balanced_and_preserve_order(df):
    buckets = df.withColumn(
        "bucket", RangeBuckets.fit(df, ["value", "id"]).number
    ).toPandas()
    assert buckets.sort_values(["value", "id"])["bucket"].is_monotonic_increasing
    assert buckets["bucket"].value_counts().max() < N_ROWS / 5


def test_running_sums(df, frame):
    ordered = frame.sort_values(["value", "id"], ascending=[False, True])
    days = ordered.groupby("group")["day"]
    expected = ordered.assign(run=days.cumsum(), run_total=days.transform("sum"))
    assert_same_rows(
        with_running_sums(df, ["group"], ["-value", "id"], {"run": "day"}), expected
    )


def test_row_numbers_treat_null_keys_as_one_group(df, frame):
    ordered = frame.sort_values("id")
    expected = ordered.assign(n=ordered.groupby("patchy", dropna=False).cumcount())
    assert_same_rows(with_row_numbers(df, ["patchy"], ["id"], "n", start=0), expected)


def test_ranks_handle_ties_across_buckets(df, frame):
    ordered = frame.sort_values(["value", "id"])
    values = ordered.groupby("day")["value"]
    ranks = {
        method: values.rank(method=method).astype(int)
        for method in ("first", "min", "max")
    }
    assert_same_rows(
        with_tied_ranks(df, ["day"], "value", "id"),
        ordered.assign(**ranks, size=values.transform("size")),
    )


def test_forward_fills_across_all_null_buckets(df, frame):
    expected = frame.sort_values(["day", "id"])
    expected[["rare", "patchy"]] = expected.groupby("group")[["rare", "patchy"]].ffill()
    assert_same_rows(
        fill_forward(df, "group", ["day", "id"], ["rare", "patchy"]), expected
    )


@pytest.mark.parametrize(("offset", "max_band_rows"), [(0, N_ROWS), (1_000_000, 100)])
def test_quantiles_are_exact_even_when_all_values_share_a_band(
    df, frame, offset, max_band_rows
):
    quantiles = {
        "lowest": 0.0,
        "low": 0.05,
        "middle": 0.5,
        "odd": 0.777,
        "highest": 1.0,
    }
    values = df.selectExpr("group", f"value + {offset} AS value")
    actual = summarize(values, ["group"], quantiles, max_band_rows).select(
        "group", "variance", *quantiles
    )
    expected = [
        (
            group,
            rows["value"].var(),
            *(rows["value"] + offset).quantile(list(quantiles.values())),
        )
        for group, rows in frame.groupby("group")
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("column", ["patchy", "rare"])
def test_group_stats_match_pandas_for_hot_and_regular_keys(df, frame, column):
    groups = frame.groupby("group")[column]
    statistics = ["sum", "max", "min", "mean", "median", np.count_nonzero, "var"]
    expected = frame.assign(
        **{
            f"s{n}": groups.transform(statistic)
            for n, statistic in enumerate(statistics)
        }
    )
    assert_same_rows(
        attach_group_stats(df, "group", column, hot_key_rows=150),
        expected.astype({"s5": int}),
    )
