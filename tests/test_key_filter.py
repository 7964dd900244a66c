"""Filtering by a key set too large to broadcast must match the equivalent join while avoiding its shuffle."""

import re

import pytest

from panelkit.operators import key_filter
from panelkit.operators.key_filter import KeyFilter
from panelkit.sources import stored_table
from panelkit.sources.workspace import Workspace
from tests.support import assert_same_rows, setting


def test_saturated_filter_matches_join_with_nulls_duplicates_and_mixed_key_types(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 4)
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 300, 9) AS a", "nullif(string(id % 5), '4') AS b"
    )
    keys_df = df.where("id % 3 = 0").selectExpr("int(a) AS a", "b")
    saturated_filter = KeyFilter.fit(keys_df)
    matched_df = saturated_filter.matching(df)
    assert matched_df.count() < saturated_filter.candidates(df).count()
    assert_same_rows(
        matched_df, df.join(keys_df, ["a", "b"], "semi").select(*df.columns)
    )
    assert_same_rows(
        saturated_filter.others(df),
        df.join(keys_df, ["a", "b"], "anti").select(*df.columns),
    )


def test_large_change_sets_and_lookups_do_not_shuffle_stored_rows(
    spark, tmp_path, monkeypatch, capsys
):
    for module in (key_filter, stored_table):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1)
    table = Workspace.open(spark, tmp_path).table("things", keys=["id"])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.upsert(spark.range(100).selectExpr("id", "0 AS v"))
        matched_df = table.matching(spark.range(95, 105))
        table.upsert(
            spark.range(90, 110).selectExpr("id", "1 AS v"), deleted=spark.range(10)
        )
        current_df = table.read()
        for df in (matched_df, current_df):
            df.explain()
            assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert_same_rows(matched_df, [(n, 0) for n in range(95, 100)])
    assert_same_rows(current_df, [(n, int(n >= 90)) for n in range(10, 110)])
    assert_same_rows(
        table.matching(spark.range(5, 95)), [(n, int(n >= 90)) for n in range(10, 95)]
    )
