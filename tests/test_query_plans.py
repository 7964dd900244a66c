"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from panelkit import Campaign
from panelkit.jobs import JOBS
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.outliers import Bounds
from panelkit.plans.base_table import ORIGINAL_SPEC, read_histories
from panelkit.plans.histories import build_cohort_histories
from panelkit.plans.panel import read_panel
from panelkit.schema import MONEY_FLOORS
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from tests.support import setting


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large inputs."""

    def explain(df) -> str:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_base_table_uses_two_shuffles_and_one_python_udf(spark, odd_dir, plan_of):
    histories = build_cohort_histories(
        read_panel(spark, odd_dir),
        read_table(spark, odd_dir, "price_index"),
        Campaign(),
    )
    plan = plan_of(
        ORIGINAL_SPEC.assemble(
            histories, Bounds(MONEY_FLOORS, dict.fromkeys(MONEY_FLOORS))
        )
    )
    assert len(re.findall(r"\bExchange", plan)) == 2
    assert plan.count("ArrowEvalPython") == plan.count("series_summary(") == 1


def test_deduplicates_before_shuffle_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["window_label"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan[plan.rindex("Exchange") :])
    assert (
        "ReadSchema: struct<row_seq:bigint,client_id:bigint,target:int,month:date>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(client_id), IsNotNull(month)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "converter_extract",
        "score_deciles",
        "roc_curve",
        "decile_report",
        "train_test_split",
    ],
)
def test_ranking_avoids_single_partition_exchange(spark, odd_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


def test_broadcasts_only_within_row_limit(spark, plan_of):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_small_key_lookup_filters_scans_before_shuffle(spark, tmp_path, plan_of):
    table = Workspace.open(spark, tmp_path).table("things", keys=["id"])
    for df in (spark.range(100), spark.range(5), spark.range(3, 8)):
        table.upsert(df.selectExpr("id", "2 * id AS v"))
    plan_lines = plan_of(table.matching(spark.range(2, 5))).splitlines()
    scan_indices = [i for i, line in enumerate(plan_lines) if "FileScan" in line]
    assert len(scan_indices) == 5
    for scan_index in scan_indices:
        downstream_node = next(
            line
            for line in reversed(plan_lines[:scan_index])
            if re.search("Exchange|Join", line)
        )
        assert re.search("BroadcastHashJoin .* LeftSemi", downstream_node)
        assert "GreaterThanOrEqual(id,2)" in plan_lines[scan_index]


def test_uniqueness_check_reads_only_client_id(spark, odd_dir, plan_of):
    bounds = Bounds(MONEY_FLOORS, dict.fromkeys(MONEY_FLOORS))
    plan = plan_of(
        ORIGINAL_SPEC.assemble(read_histories(spark, odd_dir, Campaign()), bounds)
        .groupBy("client_id")
        .count()
    )
    assert "ReadSchema: struct<client_id:bigint>" in plan and "Python" not in plan
