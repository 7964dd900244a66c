"""Versioned outputs with atomic commits: each write goes to a new directory and is published by a commit marker.

Files are never overwritten or deleted, so readers never see a partial write and a job can replace a table it is
still reading. Assumes a single writer per table. `StoredTable.superseded` lists the directories that can be expired.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from panelkit.errors import DataCheckError
from panelkit.functions.sql import quoted
from panelkit.operators.columns import (
    collect_aggregates,
    columns_of_type,
    select_columns,
)
from panelkit.operators.dedup import keep_first
from panelkit.operators.joins import MAX_BROADCAST_ROWS
from panelkit.operators.key_filter import KeyFilter, anti_join_keys
from panelkit.storage import Location

MAX_CHANGE_SETS = 12
# Compaction only rewrites older files once the newer ones total at least this fraction of their size.
COMPACTION_RATIO = 0.25

_FOLDER_NAME = re.compile(
    r"(?P<number>\d+)-(?:full|partitions|changes)(?:-batch(?P<batch>\d+))?"
)
_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
_DELETED = "_deleted"

RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Version:
    folder: Location
    number: int
    batch: int | None


@dataclass(frozen=True)
class VersionStore:
    """Manages the numbered version directories of one output."""

    root: Location

    def committed(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return (
            version
            for version in self._all()
            if (version.folder / _COMMIT_MARKER).exists()
        )

    def latest(self) -> Location:
        for version in self.committed():
            return version.folder
        raise FileNotFoundError(f"Nothing has been written to {self.root.path}")

    @contextmanager
    def new(self, kind: str = "full", batch: int | None = None) -> Iterator[Location]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        number = max((version.number for version in self._all()), default=0) + 1
        folder = self.root / (
            f"{number:06d}-{kind}" + ("" if batch is None else f"-batch{batch}")
        )
        yield folder
        (folder / _COMMIT_MARKER).create()

    def _all(self) -> list[Version]:
        matches = (_FOLDER_NAME.fullmatch(name) for name in self.root.names())
        versions = [
            Version(self.root / m[0], int(m["number"]), m["batch"] and int(m["batch"]))
            for m in matches
            if m
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one snapshot of a table.

    `bases` maps each partition directory to the version holding its base files; an unpartitioned table uses the key ''.
    `changes` lists the change sets to apply on top of the base files, oldest first.
    """

    schema: dict
    keys: list[str]
    partition_by: list[str]
    bases: dict[str, str]
    changes: list[str]


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read Parquet table that supports full overwrites and, if it has keys, row-level upserts.

    An upsert writes only a change set, which `read` merges with the base files. Beyond `max_change_sets`, the newest
    change sets are merged together. Affected partitions are only rewritten once the changes reach `COMPACTION_RATIO` of
    their size, so write volume scales with the changes rather than the table. Partition columns must be key columns.
    """

    versions: VersionStore
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_change_sets: int = MAX_CHANGE_SETS

    def exists(self) -> bool:
        return any(self.versions.committed())

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        batch_ids = (
            version.batch
            for version in self.versions.committed()
            if version.batch is not None
        )
        latest = next(batch_ids, -1)
        if batch < latest:
            raise DataCheckError(
                f"{self.versions.root.path} is at batch {latest}, ahead of its stream at {batch}"
            )
        return batch == latest

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._overlaid(self._layout())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `rows`.

        Base files and change sets are filtered before they are merged. The key range enables partition pruning and
        row group skipping.
        """
        range_exprs = {
            name: f"array(min({quoted(name)}), max({quoted(name)}))"
            for name in self.keys
        }
        key_stats = collect_aggregates(rows, {"_n_rows": "count(*)", **range_exprs})
        keys_df = rows.select(*self.keys)
        key_filter = (
            KeyFilter.fit(keys_df)
            if key_stats.pop("_n_rows") > MAX_BROADCAST_ROWS
            else None
        )
        in_range = reduce(
            and_, (F.col(name).between(*bounds) for name, bounds in key_stats.items())
        )

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            df = stored_df.where(in_range)
            return (
                key_filter.matching(df)
                if key_filter
                else df.join(F.broadcast(keys_df), list(self.keys), "semi")
            )

        return self._overlaid(self._layout(), filter_by_keys)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        self._write(
            rows,
            "full",
            batch,
            _Manifest(
                rows.schema.jsonValue(), [*self.keys], [*self.partition_by], {}, []
            ),
        )

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Insert or replace `rows` by key, and delete the keys in `deleted`.

        Keys must be non-null and unique across both inputs.
        """
        if not self.keys or not set(self.partition_by) <= set(self.keys):
            raise ValueError(
                "An upsert needs the table's keys, and any partition columns among them"
            )
        if not self.exists():
            self.replace(rows, batch)
            return
        changes_df = rows.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        manifest = self._write(
            changes_df, "changes", batch, replace(self._layout(), keys=list(self.keys))
        )
        if len(manifest.changes) > self.max_change_sets:
            self._merge_newest(manifest, batch)

    def compact(self) -> None:
        """Compact all change sets into the affected partitions so that later reads avoid a join."""
        manifest = self._layout()
        if manifest.changes:
            affected = self._touched(manifest)
            unaffected = {
                part: version
                for part, version in manifest.bases.items()
                if part not in affected
            }
            rows = self._overlaid(replace(manifest, bases=affected))
            batch = next(self.versions.committed()).batch
            kind = "partitions" if unaffected else "full"
            self._write(
                rows, kind, batch, replace(manifest, bases=unaffected, changes=[])
            )

    def superseded(self) -> list[str]:
        """List committed version directories that are no longer referenced. Expire them once older readers finish."""
        manifest, (_, *older_versions) = self._layout(), self.versions.committed()
        referenced = {*manifest.bases.values(), *manifest.changes}
        return [
            version.folder.path
            for version in older_versions
            if version.folder.name not in referenced
        ]

    def _merge_newest(self, manifest: _Manifest, batch: int | None) -> None:
        root = self.versions.root
        change_sizes = [(root / version).n_bytes() for version in manifest.changes]
        base_size = sum(
            (root / version / part).n_bytes()
            for part, version in self._touched(manifest).items()
        )
        if sum(change_sizes) >= COMPACTION_RATIO * base_size:
            self.compact()
            return
        start = len(change_sizes) - 2
        while (
            start > 0
            and sum(change_sizes[start:]) >= COMPACTION_RATIO * change_sizes[start - 1]
        ):
            start -= 1
        merged_df = self._net_changes(
            replace(manifest, changes=manifest.changes[start:])
        )
        self._write(
            merged_df,
            "changes",
            batch,
            replace(manifest, changes=manifest.changes[:start]),
        )

    def _layout(self) -> _Manifest:
        return _Manifest(
            **json.loads((self.versions.latest() / _LAYOUT_FILE).read_text())
        )

    def _partitions(self, manifest: _Manifest, version: str) -> list[str]:
        return (
            [name for name in (self.versions.root / version).names() if "=" in name]
            if manifest.partition_by
            else [""]
        )

    def _touched(self, manifest: _Manifest) -> dict[str, str]:
        changed_parts = {
            part
            for version in manifest.changes
            for part in self._partitions(manifest, version)
        }
        return {
            part: version
            for part, version in manifest.bases.items()
            if part in changed_parts
        }

    def _load(
        self, schema: StructType, version: str, parts: Sequence[str] = ("",)
    ) -> DataFrame:
        folder = self.versions.root / version
        reader = folder.spark.read.schema(schema).option("basePath", folder.path)
        rows = reader.parquet(*((folder / part).path for part in parts))
        return (
            rows if rows.columns == schema.names else select_columns(rows, schema.names)
        )

    def _net_changes(
        self, manifest: _Manifest, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_DELETED, "boolean")
        change_sets = [
            row_filter(self._load(schema, version)) for version in manifest.changes
        ]
        if len(change_sets) == 1:
            return change_sets[0]
        ranked_dfs = (
            rows.withColumn("_age", F.lit(-i)) for i, rows in enumerate(change_sets)
        )
        return keep_first(
            reduce(DataFrame.unionByName, ranked_dfs), manifest.keys, ["_age"]
        ).drop("_age")

    def _overlaid(
        self, manifest: _Manifest, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        parts_by_version = groupby(
            sorted(manifest.bases, key=manifest.bases.get), manifest.bases.get
        )
        base_dfs = [
            self._load(schema, version, list(parts))
            for version, parts in parts_by_version
        ]
        rows = row_filter(
            reduce(
                DataFrame.unionByName,
                base_dfs or [self.versions.root.spark.createDataFrame([], schema)],
            )
        )
        if manifest.changes:
            changes_df = self._net_changes(manifest, row_filter)
            keys_df = changes_df.select(*manifest.keys)
            unchanged_df = (
                anti_join_keys(rows, keys_df)
                if row_filter is _no_filter
                else rows.join(keys_df, manifest.keys, "anti")
            )
            rows = unchanged_df.unionByName(
                changes_df.where(~F.col(_DELETED)).drop(_DELETED)
            )
        return (
            rows if rows.columns == schema.names else select_columns(rows, schema.names)
        )

    def _write(
        self, rows: DataFrame, kind: str, batch: int | None, parent_manifest: _Manifest
    ) -> _Manifest:
        """Commit `rows` as a new version on top of `parent_manifest`, and return the new manifest."""
        # Disable dictionary encoding for doubles: amounts rarely repeat, and trying it takes a third of a wide
        # table's write time.
        write_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in columns_of_type(rows, DoubleType)
        }
        with self.versions.new(kind, batch) as folder:
            rows.write.options(**write_options).parquet(
                folder.path, partitionBy=parent_manifest.partition_by or None
            )
            if kind == "changes":
                manifest = replace(
                    parent_manifest, changes=[*parent_manifest.changes, folder.name]
                )
            else:
                new_bases = dict.fromkeys(
                    self._partitions(parent_manifest, folder.name), folder.name
                )
                manifest = replace(
                    parent_manifest, bases=parent_manifest.bases | new_bases
                )
            (folder / _LAYOUT_FILE).create(json.dumps(asdict(manifest)))
        return manifest
