"""Test the tables and reports that the cleaning and cohort jobs write in addition to their returned rows."""

from collections import Counter
from panelkit.plans import cleaning, cohorts, money
from panelkit.plans.panel import read_panel
from panelkit.plans.panel_sql import with_cohort_cte, with_dedup_cte
from panelkit.schema import KEY
from panelkit.sources.workspace import Workspace
from tests import made_up
from tests.made_up import JANUARY, add_row_seq, make_panel_row
from tests.support import assert_matches_sql, assert_same_rows

COHORT_MEMBERS_SQL = f"{with_cohort_cte()} SELECT * FROM members"


def test_dedup_accounts_for_every_row(spark, tmp_path):
    rows = [make_panel_row(1, JANUARY)] * 4 + [
        make_panel_row(None, JANUARY),
        make_panel_row(1, None),
    ]
    cleaning.panel_dedup(
        spark,
        made_up.write_tables(tmp_path, {"client_months": add_row_seq(rows)}),
        tmp_path / "out",
    )
    report = Workspace.open(spark, tmp_path / "out").load("reports/dedup")
    assert report == {"n_kept": 1, "n_repeats": 3, "n_without_key": 2}


def test_every_row_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    violations_df = cleaning.panel_inconsistencies(spark, odd_dir, tmp_path)
    workspace = Workspace.open(spark, tmp_path)
    quarantined_df = workspace.table("quarantine").read()
    valid_df = workspace.table("sound_rows").read()
    assert_same_rows(
        quarantined_df.drop("broken_rules").union(valid_df), read_panel(spark, odd_dir)
    )
    assert_same_rows(
        quarantined_df.select("row_seq"), violations_df.select("row_seq").distinct()
    )


def test_rows_without_price_index_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    money.deflate_money(spark, odd_dir, tmp_path)
    workspace = Workspace.open(spark, tmp_path)
    unindexed_df = workspace.table("unindexed_rows").read()
    assert_matches_sql(
        unindexed_df,
        f"{with_dedup_cte()} SELECT * FROM kept ANTI JOIN price_index USING (month)",
        odd_dir,
    )
    assert (
        workspace.load("reports/unindexed_rows")["n_rows"] == unindexed_df.count() > 0
    )


def test_clipping_uses_custom_floors_and_sigmas(spark, tmp_path):
    rows = [
        make_panel_row(client_id, JANUARY, creditcard_total_limit=limit)
        for client_id, limit in enumerate([-9.0, 3.0, 5.0])
    ]
    data_dir = made_up.write_tables(tmp_path, {"client_months": add_row_seq(rows)})
    clipped_df = cleaning.money_clip(
        spark, data_dir, floors={"creditcard_total_limit": 1}, sigmas=2
    )
    assert_same_rows(clipped_df.drop(*KEY), [(1.0,), (3.0,), (4.0,)])


def test_train_test_split_covers_cohort(spark, data_dir):
    split_df = cohorts.train_test_split(spark, data_dir)
    assert_matches_sql(split_df.drop("split_name"), COHORT_MEMBERS_SQL, data_dir)
    sizes = Counter(row.split_name for row in split_df.collect())
    assert set(sizes) == {"train", "test"} and sizes["test"] == -(-sizes.total() // 5)


def test_stratified_folds_cover_cohort(spark, data_dir):
    folds_df = cohorts.stratified_folds(spark, data_dir)
    assert_matches_sql(folds_df.drop("fold"), COHORT_MEMBERS_SQL, data_dir)
    sizes = Counter((row.tgt, row.fold) for row in folds_df.collect())
    for tgt in (0, 1):
        fold_sizes = [sizes[tgt, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
