"""Tests for row-level expressions and the campaign calendar against hand-computed values."""

from datetime import date

import pytest

from panelkit import Campaign
from panelkit.functions import scalars, series, shares
from panelkit.functions.sql import typed_literal, literal
from panelkit.operators.columns import create_small_df


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(
        spark.sql(f"SELECT {', '.join(expressions)}").first()
    )


def test_literals_round_trip_through_sql(evaluate):
    values = [
        "it's a \\ ñ",
        date(1900, 1, 1),
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        2**62,
        None,
    ]
    assert evaluate(*map(literal, values)) == values


def test_typed_literals_are_not_interpreted_as_sql(spark):
    strings = ["${env:HOME}", "'; --", ""]
    assert (
        spark.range(1).select(typed_literal(strings, "array<string>")).first()[0]
        == strings
    )


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        (("29", "71"), [100, 28, 71]),
        (("0", "0"), [0, 0, 0]),
        (("NULL", "5"), [5, 0, 100]),
        (("1.5D", "0.4D"), [1, 150, 40]),
    ],
)
def test_percent_shares_truncate_total_then_each_share(evaluate, members, expected):
    total = shares.whole_total(members)
    assert (
        evaluate(total, *(shares.percent_share(member, total) for member in members))
        == expected
    )


def test_floored_shares(evaluate):
    pairs = [("29", "71"), ("5", "0"), ("0", "0"), ("5", "int(NULL)")]
    assert evaluate(
        *(shares.floored_share(pair[0], shares.sum_or_null(pair)) for pair in pairs)
    ) == [0, 1, 0, None]


def test_safe_divide_returns_dividend_for_zero_divisor(evaluate):
    assert evaluate(
        *(scalars.safe_divide("50D", divisor) for divisor in ("0", "20", "NULL"))
    ) == [50, 2.5, None]


def test_tenure_months_and_epoch_seconds(evaluate):
    start = literal(date(2018, 1, 1))
    end = literal(date(2019, 1, 1))
    assert evaluate(scalars.tenure_months(start, end), scalars.epoch_seconds(end)) == [
        365 / 30,
        1_546_300_800,
    ]


def test_count_flags_and_recode_require_exact_match(evaluate):
    codes = {"low": 1, "high": 2}
    flag_count = scalars.count_flags(["'Yes'", "'yes'", "'Yes '", "NULL", "'Yes'"])
    assert evaluate(
        flag_count, scalars.recode("'high'", codes), scalars.recode("'HIGH'", codes)
    ) == [2, 2, None]


def test_percentages_round_half_up(evaluate):
    assert evaluate(
        scalars.rounded_percentage("23", "2000"), scalars.rounded_percentage("1", "3")
    ) == [1.2, 33.3]


def test_decile_bins_are_right_closed(evaluate):
    rank_ranges = [("3", "3"), ("3", "4"), ("21", "21"), ("30", "30")]
    assert evaluate(
        *(scalars.decile(first, last, "30") for first, last in rank_ranges)
    ) == [10, 9, 4, 1]


def test_series_statistics(evaluate):
    mixed_stats, all_null_stats, constant_stats = evaluate(
        *map(
            series.statistics,
            [
                "array(4D, 0D, NULL, 2D)",
                "array(double(NULL))",
                "array(0.1D, 0.1D, 0.1D)",
            ],
        )
    )
    assert mixed_stats == [6, 4, 0, 2, 2, 3, 4]
    assert all_null_stats == [0, None, None, None, None, 1, None]
    assert constant_stats[-1] == 0


def test_series_quantiles(evaluate):
    actual = evaluate(
        *(series.quantile("array(1D, 2D, 3D, 10D)", q) for q in (0, 0.5, 0.95, 1))
    )
    assert actual == pytest.approx([1, 2.5, 8.95, 10])


def test_default_campaign_calendar():
    campaign = Campaign()
    assert (campaign.calendar[0], campaign.training_window[-1]) == (
        date(2018, 8, 1),
        date(2019, 1, 1),
    )
    assert campaign.prediction_window == [date(2019, 3, 1), date(2019, 4, 1)]


def test_period_roles_follow_window_lengths(spark):
    campaign = Campaign(
        date(2020, 12, 1), training_months=2, lead_months=0, prediction_months=1
    )
    months = create_small_df(
        spark,
        [(campaign.month(n).replace(day=20),) for n in range(-2, 3)],
        "month date",
    )
    roles = [row[0] for row in months.selectExpr(campaign.period_role).collect()]
    assert roles == ["outside", "training", "training", "prediction", "outside"]


@pytest.mark.parametrize(
    "settings",
    [{"cutoff": date(2019, 1, 15)}, {"prediction_months": 0}, {"lead_months": -1}],
)
def test_campaign_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Campaign(**settings)
