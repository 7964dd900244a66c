"""Run a streaming query with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelkit.sources.workspace import Workspace


def process_available(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
) -> None:
    """Run `process_batch` on all unprocessed input, storing the streaming checkpoint in the workspace."""
    checkpoint_dir = workspace.root / "progress" / name
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
