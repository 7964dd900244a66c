"""Streaming jobs that upsert full panel rows into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.sql import struct_of
from panelkit.operators.columns import aggregate
from panelkit.operators.dedup import keep_first
from panelkit.plans.exports import PANEL_EXPORT
from panelkit.plans.panel import HAS_KEY, deduplicate_panel
from panelkit.schema import DATA_COLUMNS, KEY
from panelkit.sources.delimited import filter_rejected_lines, filter_valid_lines
from panelkit.sources.tables import FILES_PER_BATCH, stream_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize
from panelkit.streaming.batches import process_available

__all__ = ["stream_export_ingest", "stream_corrections_upsert"]


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest export lines, keeping the earliest valid line per client and month regardless of arrival order.

    Maintains `streamed_panel` and `streamed_quarantine`.
    """
    workspace = Workspace.open(spark, out_dir, "stream_export_ingest")
    panel = workspace.table("streamed_panel", KEY, partition_by=["month"])
    quarantine = workspace.table("streamed_quarantine", ["line_id"])

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if panel.has_batch(batch):
            return
        parsed_df = materialize(PANEL_EXPORT.parse(batch_df))
        if not quarantine.has_batch(batch):
            quarantine.upsert(filter_rejected_lines(parsed_df), batch)
        updates_df = deduplicate_panel(
            filter_valid_lines(parsed_df).drop("line_no"), arrival="line_id"
        )
        if panel.exists():
            updates_df = materialize(updates_df)
            stored_df = panel.matching(updates_df).selectExpr(
                *KEY, "line_id AS stored_id"
            )
            changed_df = updates_df.join(stored_df, list(KEY), "left").where(
                "stored_id IS NULL OR line_id < stored_id"
            )
            updates_df = changed_df.drop("stored_id")
        panel.upsert(updates_df, batch)

    process_available(
        stream_table(spark, data_dir, "export_lines", files_per_batch),
        process_batch,
        workspace,
        "export_ingest",
    )
    return panel.read()


def _get_latest_with_count(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction per key, with `n_corrections` summed over the key's rows."""
    latest_expr = f"max_by({struct_of([*DATA_COLUMNS, 'correction_id', 'issued_at'])}, struct(issued_at, correction_id))"
    latest_df = aggregate(
        corrections_df,
        KEY,
        {"newest": latest_expr, "n_corrections": "sum(n_corrections)"},
    )
    return latest_df.select("newest.*", "n_corrections")


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest correction and the correction count per client and month, regardless of arrival order.

    Maintains `restated_rows`. `seen_corrections` tracks processed IDs so redelivered messages are counted only once.
    """
    workspace = Workspace.open(spark, out_dir, "stream_corrections_upsert")
    table = workspace.table("restated_rows", KEY)
    seen_ids = workspace.table("seen_corrections", ["correction_id"])

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if seen_ids.has_batch(batch):
            return
        # Streaming `dropDuplicates` would shuffle all duplicates of a message to a single task.
        new_df = materialize(
            keep_first(batch_df.where(HAS_KEY), ["correction_id"], ["issued_at"])
        )
        if seen_ids.exists():
            new_df = materialize(
                new_df.join(seen_ids.matching(new_df), "correction_id", "left_anti")
            )

        # Write the target table first: until `seen_ids` commits the batch, a replay finds the same new messages.
        if not table.has_batch(batch):
            updates_df = _get_latest_with_count(
                new_df.selectExpr("*", "1L AS n_corrections")
            )
            if table.exists():
                updates_df = materialize(updates_df)
                updates_df = _get_latest_with_count(
                    updates_df.unionByName(table.matching(updates_df))
                )
            table.upsert(updates_df, batch)
        seen_ids.upsert(new_df.select("correction_id"), batch)

    corrections_stream = stream_table(
        spark, data_dir, "month_corrections", files_per_batch
    )
    process_available(corrections_stream, process_batch, workspace, "corrections")
    return table.read().drop("issued_at")
