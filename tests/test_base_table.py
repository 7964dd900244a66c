"""Test the base table: hand-computed examples, incremental refresh, and feature preparation against pandas."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from panelkit import Campaign
from panelkit.plans import base_table, corrections, corrections_sql, preparation
from panelkit.schema import DATA_COLUMNS, KEY, MONEY_COLUMNS
from panelkit.sources.stored_table import StoredTable
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from tests import made_up
from tests.made_up import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    MONTHS,
    make_client_history,
    add_row_seq,
    make_panel_row,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_delimited,
    collect_rows,
)

SPENDING = "creditcard_total_spending"


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    converted = {"target": 1}
    insured_borrower = {"insurance_life": "Yes", "loan_active": "Yes"}
    rows = [
        *make_client_history(
            1, {FEBRUARY: converted, JANUARY: insured_borrower, MARCH: {"region": None}}
        ),
        *make_client_history(
            2,
            {MARCH: converted, APRIL: {SPENDING: 8.0}, JANUARY: {SPENDING: -5.0}},
            months=reversed(MONTHS),
        ),
        *make_client_history(
            3, {MARCH: converted, APRIL: converted}, months=[*MONTHS[1:], MAY]
        ),
        *make_client_history(8, months=MONTHS[1:]),
        *make_client_history(10, months=[*MONTHS, MAY]),
        make_panel_row(1, APRIL, target=1),
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"), {"client_months": add_row_seq(rows)}
    )


def _read_base_table(spark, out_dir) -> pd.DataFrame:
    base_df = Workspace.open(spark, out_dir).table("base_table").read()
    return base_df.toArrow().to_pandas().set_index("client_id", drop=False).sort_index()


def test_builds_default_base_table(spark, worked_dir, tmp_path):
    base_table.abt_build(spark, worked_dir, tmp_path)
    base_pdf = _read_base_table(spark, tmp_path)
    assert base_pdf.shape == (3, 319) and not {"target", "row_seq"} & set(
        base_pdf.columns
    )
    assert base_pdf["tgt"].to_dict() == {1: 0, 2: 1, 3: 1}
    assert list(base_pdf.loc[1, ["region", "active_insurance", "active_products"]]) == [
        "Missing",
        "Ÿes",
        1,
    ]
    assert list(base_pdf.loc[2, [SPENDING, f"{SPENDING}_cer", f"{SPENDING}_min"]]) == [
        8,
        2,
        0,
    ]
    unindexed_df = Workspace.open(spark, tmp_path).table("unindexed_rows").read()
    assert collect_rows(unindexed_df.select(*KEY)) == [(3, MAY)]


def test_builds_point_in_time_base_table(spark, worked_dir, tmp_path):
    base_table.abt_point_in_time(spark, worked_dir, tmp_path)
    base_pdf = _read_base_table(spark, tmp_path)
    assert list(base_pdf.loc[1, ["region", "active_insurance", "active_products"]]) == [
        "NORTH",
        "Yes",
        2,
    ]
    assert list(base_pdf.loc[2, [SPENDING, f"{SPENDING}_count_nonzero"]]) == [-5, 5]


def test_custom_cutoff_shifts_feature_and_label_windows(spark, worked_dir):
    base_df = base_table.abt_point_in_time(
        spark, worked_dir, campaign=Campaign(date(2018, 11, 1))
    )
    expected = [
        (client_id, date(2018, 11, 1), tgt)
        for client_id, tgt in [(1, 1), (2, 0), (3, 0)]
    ]
    assert_same_rows(base_df.select("client_id", "month", "tgt"), expected)


def test_point_in_time_features_ignore_months_after_cutoff(spark, odd_dir, tmp_path):
    altered_rows = [
        (
            row
            | make_panel_row(
                row["client_id"],
                row["month"],
                region="ELSEWHERE",
                **dict.fromkeys(MONEY_COLUMNS, 9e9),
            )
            if row["month"] and row["month"] > JANUARY
            else row
        )
        for row in made_up.make_dirty_tables()["client_months"]
    ]
    altered_dir = made_up.write_tables(tmp_path, {"client_months": altered_rows})
    original_df, altered_df = (
        base_table.abt_point_in_time(spark, data_dir).drop("tgt")
        for data_dir in (odd_dir, altered_dir)
    )
    assert_same_rows(altered_df, original_df)


def _make_corrections(rows: list[dict]) -> list[dict]:
    return [
        {"correction_id": i, "issued_at": datetime(2019, 6, 1), **row}
        for i, row in enumerate(rows)
    ]


CORRECTION_ROWS = [
    make_panel_row(1, MONTHS[0]),
    make_panel_row(2, JANUARY, package_active="Yes"),
    make_panel_row(3, MARCH, target=1, **{SPENDING: 7000.0}),
]
EXPECTED_COHORT_CHANGES = [(1, "entered"), (2, "left"), (3, "relabelled")]


@pytest.fixture
def refresh(spark, tmp_path):
    """Provide a function that applies corrections to five clients, checks the result and returns the workspace.

    Client 4 exceeds the outlier caps.
    """
    outliers = {APRIL: dict.fromkeys(MONEY_COLUMNS, 90_000.0)}
    panel = add_row_seq(
        [
            *make_client_history(1, months=MONTHS[1:]),
            *make_client_history(2),
            *make_client_history(3),
            *make_client_history(4, outliers),
            *make_client_history(5),
        ]
    )

    def run_refresh(correction_rows: list[dict]) -> Workspace:
        tables = {
            "client_months": panel,
            "month_corrections": _make_corrections(correction_rows),
        }
        data_dir = made_up.write_tables(tmp_path / str(len(correction_rows)), tables)
        out_dir = tmp_path / "out"
        assert_matches_sql(
            corrections.abt_refresh(spark, data_dir, out_dir),
            corrections_sql.ABT_REFRESH,
            data_dir,
        )
        return Workspace.open(spark, out_dir)

    return run_refresh


def _last_written_clients(spark, workspace: Workspace, table_name: str) -> set[int]:
    return {
        row.client_id
        for row in spark.read.parquet(
            workspace.versions(table_name).latest().path
        ).collect()
    }


def test_refresh_writes_only_rows_affected_by_new_corrections(spark, refresh):
    workspace = refresh(CORRECTION_ROWS)
    assert _last_written_clients(spark, workspace, "base_table") == {1, 2, 3, 4}
    latest_version = workspace.versions("base_table").latest()

    refresh(CORRECTION_ROWS)
    assert workspace.versions("base_table").latest() == latest_version
    assert_same_rows(
        workspace.table("cohort_changes").read().select("client_id", "change"),
        EXPECTED_COHORT_CHANGES,
    )

    refresh(
        [
            *CORRECTION_ROWS,
            make_panel_row(3, MARCH, **{SPENDING: 7000.0}),
            make_panel_row(5, JANUARY),
        ]
    )
    assert _last_written_clients(spark, workspace, "histories") == {3, 5}
    assert _last_written_clients(spark, workspace, "base_table") - {4} == {3}
    assert workspace.load("reports/cohort_changes") == {
        "entered": 1,
        "left": 1,
        "relabelled": 0,
    }


def test_refresh_preserves_report_when_interrupted_after_upsert(refresh, monkeypatch):
    def upsert_then_fail(
        table: StoredTable, *args, upsert=StoredTable.upsert, **kwargs
    ) -> None:
        upsert(table, *args, **kwargs)
        if table.versions.root.name == "base_table":
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        refresh(CORRECTION_ROWS)
    assert_same_rows(
        refresh(CORRECTION_ROWS)
        .table("cohort_changes")
        .read()
        .select("client_id", "change"),
        EXPECTED_COHORT_CHANGES,
    )


def test_corrected_panel_is_unchanged_above_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    latest_df = corrections.get_latest_corrections(
        read_table(spark, odd_dir, "month_corrections")
    )
    inputs = (
        read_table(spark, odd_dir, "client_months"),
        latest_df,
        latest_df.select("client_id").distinct(),
    )
    broadcast_result_df = corrections.build_corrected_panel(*inputs)
    monkeypatch.setattr(corrections, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(corrections.build_corrected_panel(*inputs), broadcast_result_df)


def test_panel_upsert_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    tables = made_up.make_dirty_tables()
    correction_rows = tables["month_corrections"]
    for i, batch in enumerate(
        [correction_rows[::2], correction_rows[1::2], correction_rows[::2]]
    ):
        data_dir = made_up.write_tables(
            tmp_path / str(i), tables | {"month_corrections": batch}
        )
        merged_df = corrections.panel_upsert(spark, data_dir, tmp_path / "out")
    assert merged_df.columns[:53] == list(DATA_COLUMNS)
    assert_matches_sql(merged_df, corrections_sql.PANEL_UPSERT, odd_dir)


def _select_numeric_features(base_pdf: pd.DataFrame) -> pd.DataFrame:
    """Select candidate numeric and date features, converting dates to days since the Unix epoch."""
    date_cols = ["month", "first_product_dt", "last_product_dt"]
    epoch_days = {
        name: (pd.to_datetime(base_pdf[name]) - pd.Timestamp(0)).dt.days
        for name in date_cols
    }
    return (
        base_pdf.assign(**epoch_days)
        .select_dtypes("number")
        .drop(columns=["client_id", "tgt"])
    )


def _upper_triangle(numeric_pdf: pd.DataFrame) -> pd.DataFrame:
    corr_matrix = numeric_pdf.loc[:, numeric_pdf.nunique() != 1].corr().abs().fillna(0)
    return corr_matrix * (1 - np.tri(len(corr_matrix)))


def test_correlations_match_pandas(spark, odd_dir, tmp_path):
    pairs_df = preparation.abt_correlations(spark, odd_dir, tmp_path)
    numeric_pdf = _select_numeric_features(_read_base_table(spark, tmp_path))
    upper_triangle = _upper_triangle(numeric_pdf)
    names = list(upper_triangle.columns)
    values = upper_triangle.to_numpy()
    non_null_mask = numeric_pdf[names].notna().to_numpy(dtype=int)
    pair_counts = non_null_mask.T @ non_null_mask
    upper_indices = zip(*np.triu_indices(len(names), 1), strict=True)
    assert_same_rows(
        pairs_df,
        [
            (names[i], names[j], int(pair_counts[i, j]), values[i, j])
            for i, j in upper_indices
        ],
    )

    exported_matrix = read_delimited(Workspace.open(spark, tmp_path), "correlations")
    assert list(exported_matrix.columns) == names
    assert np.allclose(exported_matrix, values)


def test_pruning_matches_pandas(spark, data_dir, tmp_path):
    status_df = preparation.abt_prune(spark, data_dir, tmp_path)
    base_pdf = _read_base_table(spark, tmp_path)
    numeric_pdf = _select_numeric_features(base_pdf)
    max_corr = _upper_triangle(numeric_pdf).max()
    expected = dict.fromkeys(base_pdf.columns, "kept")
    expected |= dict.fromkeys(
        numeric_pdf.columns.difference(max_corr.index), "constant"
    )
    expected |= dict.fromkeys(max_corr.index[max_corr > 0.8], "correlated")
    indexed_statuses = enumerate(expected.items(), start=1)
    assert_same_rows(
        status_df,
        [
            (name, i, status, max_corr.get(name))
            for i, (name, status) in indexed_statuses
        ],
    )

    pruned_df = Workspace.open(spark, tmp_path).table("pruned_base_table").read()
    assert pruned_df.columns == [
        name for name, status in expected.items() if status == "kept"
    ]
    assert pruned_df.count() == len(base_pdf)


def test_encoding_matches_pandas(spark, odd_dir, tmp_path):
    encoded_pdf = preparation.abt_encode(spark, odd_dir, tmp_path).toPandas()
    base_pdf = _read_base_table(spark, tmp_path)
    numeric_pdf = _select_numeric_features(base_pdf)
    max_corr = _upper_triangle(numeric_pdf).max()
    expected = {
        name: (
            column * 86_400
            if name.endswith("_dt")
            else (column - column.mean()) / column.std(ddof=0)
        )
        for name, column in numeric_pdf[max_corr.index[max_corr <= 0.8]].items()
    }
    for name in base_pdf.columns.drop([*numeric_pdf.columns, "client_id", "tgt"]):
        expected |= {
            f"{name}_{value}": base_pdf[name] == value
            for value in sorted(base_pdf[name].dropna().unique())
        }

    feature_names_df = Workspace.open(spark, tmp_path).table("feature_names").read()
    assert sorted(collect_rows(feature_names_df)) == list(enumerate(expected))
    feature_matrix = encoded_pdf.pivot(
        index="client_id", columns="feature", values="feature_value"
    )
    assert len(encoded_pdf) == len(base_pdf) * len(expected)
    assert np.allclose(
        feature_matrix[list(expected)],
        pd.DataFrame(expected).astype(float),
        equal_nan=True,
    )
    assert (encoded_pdf["tgt"] == encoded_pdf["client_id"].map(base_pdf["tgt"])).all()
