"""Select, derive and reshape columns."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from panelkit.functions.sql import array_of, typed_literal, quoted


def filter_column_names(
    names: Iterable[str],
    *,
    containing: Sequence[str] = (),
    without: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
) -> list[str]:
    """Return the names that match all given conditions, preserving order. Matching is case-sensitive."""
    return [
        name
        for name in names
        if name.startswith(prefix)
        and name.endswith(suffix)
        and all(substring in name for substring in containing)
        and not any(substring in name for substring in without)
    ]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [
        field.name for field in df.schema.fields if isinstance(field.dataType, types)
    ]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, without treating dots as struct field access."""
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise `KeyError` for unknown names so that typos are caught."""
    to_drop = set(names)
    if missing := to_drop - set(df.columns):
        raise KeyError(f"No such columns: {sorted(missing)}")
    return select_columns(df, (name for name in df.columns if name not in to_drop))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place or append new ones in a single projection, like `withColumns` for SQL expressions."""
    projection = {name: quoted(name) for name in df.columns} | {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*projection.values())


def aggregate(
    df: DataFrame, group_cols: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by `group_cols` and aggregate with SQL expressions. With no grouping columns, return exactly one row."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items())
    )


def collect_aggregates(df: DataFrame, expressions: Mapping[str, str]) -> dict:
    """Compute global aggregates in one pass and collect them as a dict."""
    return aggregate(df, [], expressions).collect()[0].asDict() if expressions else {}


def unpivot_columns(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression, with the `keep` columns, a zero-based `column_no` and `value`.

    In long format, one narrow aggregation replaces a wide one and stays within whole-stage code generation limits.
    """
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({array_of(expressions)}) AS (column_no, value)"
    )


def with_column_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `column_no` with the corresponding `column_name`, preserving column order."""
    name = typed_literal(list(names), "array<string>")[F.col("column_no")]
    return df.withColumn("column_no", name).withColumnRenamed(
        "column_no", "column_name"
    )


def reindex_by_column(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reindex statistics from `column_no` to `column_name`, adding a row of nulls for each missing column."""
    index_df = stats.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return with_column_name(index_df.join(stats, "column_no", "left"), names)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
