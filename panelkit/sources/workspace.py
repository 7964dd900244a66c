"""A job's output directory, holding named tables, delimited extracts, fitted parameters and reports."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.delimited import DELIMITER
from panelkit.sources.stored_table import StoredTable, VersionStore
from panelkit.storage import Location, new_checkpoint_path

logger = logging.getLogger(__name__)

_DOCUMENT_FILE = "content.json"


@dataclass(frozen=True)
class Workspace:
    root: Location

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, job_name: str = "run"
    ) -> Self:
        """Open the workspace at `out_dir`, defaulting to a new path under the checkpoint directory."""
        if not out_dir:
            out_dir = new_checkpoint_path(spark, job_name)
            logger.info("%s keeps its outputs in %s", job_name, out_dir)
        return cls(Location(spark, str(out_dir)))

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.root / name)

    def table(
        self, name: str, keys: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.versions(name), keys, partition_by)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back, so downstream steps scan its files instead of recomputing `df`."""
        table = self.table(name, partition_by=partition_by)
        table.replace(df)
        return table.read()

    def write_delimited(
        self, name: str, df: DataFrame, delimiter: str = DELIMITER
    ) -> None:
        """Write delimited UTF-8 text with a header and no index column, one file per partition."""
        with self.versions(name).new() as version_dir:
            df.write.csv(
                version_dir.path,
                sep=delimiter,
                header=True,
                encoding="UTF-8",
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Quarantine rows for manual review and report the row count."""
        quarantined_df = self.write_table(name, df)
        n_rows = quarantined_df.count()
        self.report(
            name, {"n_rows": n_rows}, logging.WARNING if n_rows else logging.INFO
        )
        return quarantined_df

    def save(self, name: str, value: Any) -> None:
        """Save a small value, such as fitted parameters, as JSON."""
        with self.versions(name).new() as version_dir:
            (version_dir / _DOCUMENT_FILE).create(
                json.dumps(value, indent=2, default=str)
            )

    def load(self, name: str) -> Any:
        return json.loads((self.versions(name).latest() / _DOCUMENT_FILE).read_text())

    def report(self, name: str, metrics: Any, level: int = logging.INFO) -> None:
        """Log metrics and save them under `reports/NAME`."""
        logger.log(level, "%s: %s", name, metrics)
        self.save(f"reports/{name}", metrics)
