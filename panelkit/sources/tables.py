"""Read the input tables. Each is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.columns import select_columns
from panelkit.schema import TABLE_TYPES, to_ddl

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's declared columns in schema order. Raises an error if a column is missing."""
    return select_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_TYPES[name]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table as a streaming file source with its declared schema."""
    # The file source treats a plain path as a directory, so use a glob, which can also match a single file.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
