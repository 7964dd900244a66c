"""Tests for stored table upserts, failure recovery and the shared checkpoint directory."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from panelkit.errors import DataCheckError
from panelkit.operators.columns import create_small_df
from panelkit.sources.workspace import Workspace
from panelkit.storage import Location, ScratchSpace, get_checkpoint_dir, spool
from tests.support import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return Workspace.open(spark, tmp_path).table(
        "things", keys=["k"], partition_by=["k"]
    )


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, "k int, v string")


def _get_version_types(table) -> list[str]:
    return [
        version.folder.name.split("-")[1] for version in table.versions.committed()
    ][::-1]


@pytest.mark.parametrize("max_change_sets", [1, 10])
def test_upserts_are_last_write_wins_with_and_without_compaction(
    table, rows, max_change_sets
):
    table = replace(table, max_change_sets=max_change_sets)
    table.upsert(rows((1, "a"), (2, "a"), (3, "a")))
    initial_snapshot = table.read()
    table.upsert(rows((2, "b"), (4, "b")), deleted=rows((1, None)))
    table.upsert(rows((2, None)), deleted=rows((4, None)))
    table.upsert(rows((1, "d")))
    assert_same_rows(table.read(), [(1, "d"), (2, None), (3, "a")])
    assert_same_rows(initial_snapshot, [(1, "a"), (2, "a"), (3, "a")])
    assert _get_version_types(table).count("partitions") == (
        1 if max_change_sets == 1 else 0
    )

    table.compact()
    assert _get_version_types(table)[-1] == "partitions"
    assert_same_rows(
        table.matching(rows((1, "x"), (3, "x"), (4, "x"))), [(1, "d"), (3, "a")]
    )


def test_compaction_rewrites_only_changed_partitions_and_superseded_data_can_be_expired(
    spark, table, rows, tmp_path
):
    table.replace(rows((1, "a"), (2, "a"), (3, "a")))
    for batch_id, value in enumerate("bc"):
        table.upsert(rows((2, value)), batch_id, deleted=rows((3, None)))
        table.compact()
    assert [name for name in table.versions.latest().names() if "=" in name] == ["k=2"]

    superseded = [Path(folder).name for folder in table.superseded()]
    assert len(superseded) == 3
    shutil.copytree(
        table.versions.root.path,
        tmp_path / "expired",
        ignore=shutil.ignore_patterns(*superseded),
    )
    vacuumed_table = Workspace.open(spark, tmp_path).table("expired")
    assert_same_rows(vacuumed_table.read(), [(1, "a"), (2, "c")])
    assert vacuumed_table.has_batch(1)


def test_small_change_sets_are_merged_without_rewriting_large_table(
    spark, rows, tmp_path
):
    table = replace(
        Workspace.open(spark, tmp_path).table("large", keys=["k"]), max_change_sets=2
    )
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS k", "md5(string(id)) AS v")
    )
    for batch_id in range(5):
        table.upsert(
            rows((0, str(batch_id))), batch_id, deleted=rows((batch_id + 1, None))
        )
    assert (
        set(_get_version_types(table)[1:]) == {"changes"}
        and len(_get_version_types(table)) - len(table.superseded()) <= 3
    )
    assert_same_rows(table.read().where("k <= 5"), [(0, "4")])
    assert table.read().count() == 19_995 and table.has_batch(4)


def test_scratch_space_is_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.spool(spark.range(3))
        scratch_file = Location(spark, scratch_df.inputFiles()[0])
        result = spool(scratch_df)
        assert scratch_file.exists()
    assert not scratch_file.exists() and result.count() == 3


def test_has_batch_raises_when_table_is_ahead_of_stream(table, rows):
    table.replace(rows((1, "a")), batch=5)
    with pytest.raises(DataCheckError, match="ahead of its stream"):
        table.has_batch(0)


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "a")), batch=0)
    failing_df = spark.range(4).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('stopped'), 'b') AS v"
    )
    with pytest.raises((PySparkException, Py4JError)):
        table.upsert(failing_df, batch=1)
    assert table.has_batch(0) and not table.has_batch(1)
    assert_same_rows(table.read(), [(1, "a")])
    table.upsert(rows((2, "c")), batch=1)
    assert_same_rows(table.read(), [(1, "a"), (2, "c")])


def test_empty_table_preserves_schema(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows())
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    assert table.read().isEmpty()


def _fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            _fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_cluster_session({}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
