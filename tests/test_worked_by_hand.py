"""End-to-end job tests on a few synthetic clients, checked against hand-computed values rather than reference SQL.

Clients 1, 2 and 3 form the cohort, and only client 1 converts. Client 4 has an active package in January, and client 5
has only two months of history. The price index rises by 0.25 a month, from 2 in August to 4 in April.
"""

import math
from datetime import date, datetime

import pytest

from panelkit.jobs import JOBS
from panelkit.schema import COUNT_COLUMNS, MONEY_COLUMNS
from tests import made_up
from tests.made_up import (
    APRIL,
    FEBRUARY,
    HEADER,
    JANUARY,
    MARCH,
    MONTHS,
    export_line,
    make_client_history,
    add_row_seq,
    make_panel_row,
)
from tests.support import assert_same_rows, collect_rows

SPENDING = "creditcard_total_spending"
BALANCE = "savingaccount_balance_average"
OCTOBER, NOVEMBER, DECEMBER = MONTHS[2:5]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    null_avg_balance = {BALANCE: None, "savingaccount_balance_firstdate": 100.0}
    panel = [
        *make_client_history(
            1,
            {
                JANUARY: {SPENDING: 650.0, "sex": "M", "region": "North"},
                APRIL: {"target": 1},
            },
        ),
        *make_client_history(2, {JANUARY: {SPENDING: -65.0, **null_avg_balance}}),
        *make_client_history(
            3, {JANUARY: {SPENDING: None, "sex": None, "region": "north"}}
        ),
        *make_client_history(
            4, {JANUARY: {"package_active": "Yes", "target": 1, BALANCE: 450.0}}
        ),
        *make_client_history(5, months=[MARCH, APRIL]),
        make_panel_row(5, APRIL),
        make_panel_row(2, MARCH, target=1),
        make_panel_row(None, None, target=1, package_active=None),
    ]
    score_log = [
        (1, 0.2, 1),
        (1, 0.7, 2),
        (1, None, 3),
        (2, 0.9, 1),
        (2, 0.4, 1),
        (3, 0.7, 1),
        (9, 0.8, 1),
    ]
    scores = [
        {
            "score_id": score_id,
            "model_name": "m",
            "split_name": "test",
            "client_id": client_id,
            "score": score,
        }
        | {"scored_at": datetime(2018, 6, day)}
        for score_id, (client_id, score, day) in enumerate(score_log)
    ]
    line = export_line(make_panel_row(1, JANUARY))
    files = {
        "a": [HEADER, line, "cut", "(2 rows affected)"],
        "b": [HEADER, "(4 rows affected)"],
        "c": [HEADER, line],
    }
    tables = {
        "client_months": add_row_seq(panel),
        "model_scores": scores,
        "export_lines": made_up.export_lines(files),
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_table_summary(run):
    assert collect_rows(run("table_summary")) == [(41, 53, 2173, 6, 9, 39, 40)]


def test_describe_all(run):
    column_stats = {row.column_name: row for row in run("describe_all").collect()}
    spending = column_stats[SPENDING]
    sex = column_stats["sex"]
    assert (
        spending.data_type,
        spending.n_values,
        spending.min_value,
        spending.p50,
    ) == ("double", 40, -65, 200)
    assert spending.mean_value == pytest.approx(8185 / 40)
    assert (sex.data_type, sex.n_values, sex.mean_value) == ("string", 40, None) and {
        "F",
        39,
        2,
    } <= set(sex)


def test_history_lengths(run):
    assert_same_rows(run("history_lengths"), [(9, 9, 3), (10, 9, 1), (3, 2, 1)])


def test_duplicate_conflicts(run):
    assert_same_rows(
        run("duplicate_conflicts"),
        [(5, APRIL, 2, 1, 1, 370, 380), (2, MARCH, 2, 2, 2, 160, 390)],
    )


def test_converter_extract(run):
    assert_same_rows(
        run("converter_extract").select("row_num", "client_id"),
        [(8, 1), (39, 2), (40, None)],
    )


def test_fill_mean(run):
    filled = (
        run("fill_mean")
        .where("n_filled > 0")
        .select("client_id", "n_filled", SPENDING, BALANCE)
    )
    assert_same_rows(filled, [(2, 1, -65.0, 7650 / 37), (3, 1, 7585 / 37, 200.0)])


def test_rolling_cutoff_cohorts(run):
    members = {
        (row.cutoff, row.client_id): row
        for row in run("rolling_cutoff_cohorts").collect()
    }
    assert len(members) == 15 and (JANUARY, 4) not in members
    assert {key for key, row in members.items() if row.tgt} == {
        (OCTOBER, 4),
        (NOVEMBER, 4),
        (JANUARY, 1),
    }
    assert members[JANUARY, 1].spending_cer_mean == pytest.approx(
        (200 / 2.75 + 200 / 3 + 200) / 3
    )
    assert members[JANUARY, 2].balance_cer_mean == pytest.approx(
        (200 / 2.75 + 200 / 3) / 2
    )


def test_conversion_by_segment(run):
    by_sex = (
        run("conversion_by_segment").where("column_name = 'sex'").drop("column_name")
    )
    assert_same_rows(
        by_sex,
        [("M", 1, 1, 1.0, 3.0), ("F", 1, 0, 0.0, 0.0), ("Missing", 1, 0, 0.0, 0.0)],
    )


def test_real_money_by_region(run):
    january_df = (
        run("real_money_by_region").where("month = DATE '2019-01-01'").drop("month")
    )
    assert_same_rows(
        january_df, [("NORTH", 3, 785 / 3.25, 100.0), ("Missing", 1, 0.0, 200 / 3.25)]
    )


def test_abt_cutoff_money(run):
    amount_exprs = (
        f"money_values[{MONEY_COLUMNS.index(name)}]" for name in (SPENDING, BALANCE)
    )
    actual = run("abt_cutoff_money").selectExpr("client_id", *amount_exprs)
    assert_same_rows(actual, [(1, 650.0, 200.0), (2, -65.0, 150.0), (3, 0.0, 200.0)])


def test_attach_scores(run):
    assert_same_rows(
        run("attach_scores"),
        [("m", 1, 1, 0.7, 1), ("m", 2, 4, 0.4, 0), ("m", 3, 5, 0.7, 0)],
    )


def test_top_scored_clients(run):
    assert_same_rows(
        run("top_scored_clients").drop("model_name"),
        [(1, 9, 0.8), (2, 1, 0.7), (3, 3, 0.7), (4, 2, 0.4)],
    )


def test_backtest_by_region(run):
    assert_same_rows(
        run("backtest_by_region"),
        [("m", "NORTH", 2, 1, 1.0), ("m", "Missing", 1, 0, None)],
    )


def test_feature_drift(run):
    february_drift = {
        row.column_name: row
        for row in run("feature_drift").collect()
        if row.month == FEBRUARY
    }
    assert len(february_drift) == 48 and february_drift["operations_web"][2:] == (
        4,
        0,
        0.0,
    )
    empty_bin_psi = (0.0001 - 1 / 24) * math.log(0.0001 * 24)
    assert february_drift["sex"].psi == pytest.approx(
        (1 - 22 / 24) * math.log(24 / 22) + 2 * empty_bin_psi
    )


def test_client_profiles(spark, tmp_path):
    # The mean of 2, 8 and six 1s is 2. After mean imputation, client 1 has 2, 2, 2, 2, 2, 8, and the 95th percentile
    # of all twelve values is 2 + 0.45 * 6.
    web_operations = {
        month: {"operations_web": n}
        for month, n in zip(MONTHS, [None, 2, None, None, None, 8, 99, 99, 99])
    }
    invalid_history = make_client_history(
        3, {DECEMBER: {"last_product_dt": date(2017, 1, 1)}}
    )
    panel = add_row_seq(
        [
            *make_client_history(1, web_operations),
            *make_client_history(2, {MARCH: {"target": 1}}),
            *invalid_history,
        ]
    )
    profiles = JOBS["panel_to_client_profiles"](
        spark, made_up.write_tables(tmp_path, {"client_months": panel})
    )
    web_index = len(MONEY_COLUMNS) + COUNT_COLUMNS.index("operations_web")
    actual = profiles.selectExpr(
        "client_id", "tgt", f"mean_values[{web_index}]", f"p75_values[{web_index}]"
    )
    assert_same_rows(actual, [(1, 0, 14.7 / 6, 2.0), (2, 1, 1.0, 1.0)])


def test_identity_features_encode_age_bands_and_count_active_products(spark, tmp_path):
    bands = [
        "Menor a 18 años",
        "Entre 18 y 29 años",
        "Entre 30 y 39 años",
        "Entre 40 y 49 años",
    ]
    bands += [
        "Entre 50 y 59 años",
        "Entre 60 y 64 años",
        "Entre 65 y 69 años",
        "Mayor a 70 años",
    ]
    flags = [
        "loan_active",
        "mortgage_active",
        "creditcard_active",
        "savingaccount_active_arg",
    ]
    flags += [
        "savingaccount_active_dollar",
        "debitcard_active",
        "investment_active",
        "creditcard_premium",
    ]
    clients = enumerate(zip(bands, flags, strict=True))
    panel = [
        row
        for n, (band, flag) in clients
        for row in make_client_history(
            n, {JANUARY: {"client_age_grp": band, flag: "Yes"}}
        )
    ]
    features = JOBS["identity_features"](
        spark, made_up.write_tables(tmp_path, {"client_months": add_row_seq(panel)})
    )
    ordered = features.toPandas().sort_values("client_id")
    assert list(ordered["client_age_grp_ordinal"]) == [
        1800,
        1829,
        3039,
        4049,
        5059,
        6064,
        6569,
        7000,
    ]
    assert list(ordered["active_products"]) == [1, 1, 1, 1, 1, 1, 0, 0]
