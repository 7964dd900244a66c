"""Streams must end with the batch answer, whatever the order of arrival and wherever they are stopped."""

import pytest
from pyspark.errors import StreamingQueryException

from panelkit.plans.exports_sql import EXPORT_REJECTS
from panelkit.sources.stored_table import StoredTable
from panelkit.sources.workspace import Workspace
from panelkit.streaming import ingest, ingest_sql, summaries, summaries_sql
from tests import made_up
from tests.support import assert_matches_sql

STREAMS = [
    (ingest.stream_export_ingest, "export_lines", ingest_sql.STREAM_EXPORT_INGEST),
    (
        ingest.stream_corrections_upsert,
        "month_corrections",
        ingest_sql.STREAM_CORRECTIONS_UPSERT,
    ),
    (
        summaries.stream_cohort_status,
        "client_months",
        summaries_sql.STREAM_COHORT_STATUS,
    ),
    (
        summaries.stream_client_money_stats,
        "client_months",
        summaries_sql.STREAM_CLIENT_MONEY_STATS,
    ),
    (
        summaries.stream_month_summary,
        "client_months",
        summaries_sql.STREAM_MONTH_SUMMARY,
    ),
]


def _fail_after_next_write(patch: pytest.MonkeyPatch) -> None:
    """Fail once a table has a batch that the stream has not yet recorded as done."""
    for name in ("replace", "upsert"):

        def write_then_stop(*arguments, write=getattr(StoredTable, name)):
            write(*arguments)
            raise RuntimeError("stopped on purpose")

        patch.setattr(StoredTable, name, write_then_stop)


@pytest.mark.parametrize(
    ("job", "source", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_shuffled_files_and_a_stop_in_mid_batch(spark, tmp_path, job, source, sql):
    data_dir = made_up.write_tables(tmp_path / "data", {})
    out_dir = tmp_path / "out"
    rows = made_up.make_dirty_tables()[source]

    def deliver(part: int) -> None:
        made_up.write_parquet_file(
            tmp_path / "data" / f"{source}.parquet" / f"{part}.parquet",
            source,
            rows[part::3],
        )

    deliver(0)
    assert_matches_sql(job(spark, data_dir, out_dir), sql, data_dir)

    deliver(1)
    deliver(2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        _fail_after_next_write(patch)
        job(spark, data_dir, out_dir, files_per_batch=1)
    assert_matches_sql(job(spark, data_dir, out_dir, files_per_batch=1), sql, data_dir)

    if job is ingest.stream_export_ingest:
        quarantine = Workspace.open(spark, out_dir).table("streamed_quarantine").read()
        assert_matches_sql(quarantine.drop("line_text"), EXPORT_REJECTS, data_dir)
