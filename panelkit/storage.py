"""Checkpointing and file system helpers for the cluster's shared storage."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="panelkit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, size statistics and column pruning."""
    return _round_trip_parquet(df, new_checkpoint_path(df.sparkSession, "spool"))


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    # Intermediate data is mostly hashes, amounts and text, where dictionary encoding only adds overhead.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores a multi-step job's intermediate tables in a shared directory, deleted on exit.

    Steps exchange results only through these tables, so inside the block Spark is configured to delete each step's
    shuffle files as soon as the step finishes.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Location(spark, new_checkpoint_path(spark, "scratch"))

    def __enter__(self) -> Self:
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP, self._cleanup_before)
        file_system, path = self._folder._resolve()
        file_system.delete(path, True)

    def spool(self, df: DataFrame) -> DataFrame:
        return _round_trip_parquet(df, (self._folder / uuid.uuid4().hex).path)


@dataclass(frozen=True)
class Location:
    """A file or directory on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
