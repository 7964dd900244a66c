"""Shared test helpers for locating test data and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelkit.session import get_session
from panelkit.sources.workspace import Workspace

Rows = DataFrame | pd.DataFrame | Iterable[Sequence]

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_local_session() -> SparkSession:
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(sql)
        return (
            list(
                zip(
                    result.columns,
                    map(_to_spark_type, map(str, result.types)),
                    strict=True,
                )
            ),
            result.fetchall(),
        )


def _to_spark_type(name: str) -> str:
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES.get(name, name.lower())
    )


def read_delimited(workspace: Workspace, name: str) -> pd.DataFrame:
    files = sorted(Path(workspace.versions(name).latest().path).glob("*.csv"))
    return pd.concat(pd.read_csv(file, sep="|") for file in files)


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    positives, negatives = (scores[labels == label].to_numpy() for label in (1, 0))
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def collect_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, pd.DataFrame):
        rows = rows.astype(object).where(rows.notna(), None).itertuples(index=False)
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder keyed rows."""
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
        for value in row
    ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            differences = [
                (i, a, b)
                for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
                if not _is_close(a, b)
            ]
            assert (
                not differences
            ), f"Row {actual_row[:3]} differs (column, actual, expected): {differences[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, [
        pair
        for pair in zip(df.dtypes, expected_dtypes, strict=False)
        if pair[0] != pair[1]
    ]
    assert_same_rows(df, expected_rows)
