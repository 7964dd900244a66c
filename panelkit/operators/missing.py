"""Imputation strategies for missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.sql import literal, quoted, struct_of
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    collect_aggregates,
    select_columns,
)
from panelkit.operators.dedup import keep_first
from panelkit.operators.ordering import RangeBuckets


def fill_constant(
    df: DataFrame, numeric_value: float = 0, string_value: str = "0"
) -> DataFrame:
    """Fill nulls in all numeric and string columns with constants. Columns of other types are unchanged."""
    return df.fillna(numeric_value).fillna(string_value)


def fill_midpoint(
    df: DataFrame, column: str, start_col: str, end_col: str
) -> DataFrame:
    """Fill nulls in `column` with the midpoint of `start_col` and `end_col`, where both are non-null."""
    return with_sql_columns(
        df,
        {
            column: f"coalesce({quoted(column)}, ({quoted(start_col)} + {quoted(end_col)}) / 2)"
        },
    )


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, fill nulls with the column mean and count each row's imputed values in `n_filled`."""
    means = collect_aggregates(df, {name: f"avg({quoted(name)})" for name in columns})
    fill_exprs = {
        name: f"coalesce(double({quoted(name)}), {literal(mean)})"
        for name, mean in means.items()
    }
    null_flags = [
        f"int({quoted(name)} IS NULL)"
        for name, mean in means.items()
        if mean is not None
    ]
    return with_sql_columns(
        df, {**fill_exprs, "n_filled": " + ".join(null_flags) or "0"}
    )


def fill_forward(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls with the last non-null value per key. `order_by` must have no ties within a key.

    Rows are partitioned into range buckets to spread hot keys across tasks. When a key continues from earlier
    buckets, a seed row with its last non-null values is prepended to the bucket.
    """
    buckets = RangeBuckets.fit(df, [quoted(name) for name in (key, *order_by)])
    bucketed = df.withColumn("_bucket", buckets.number)
    order_sql = ", ".join(map(quoted, order_by))

    def build_fill_exprs(window: str) -> dict[str, str]:
        return {name: f"last({quoted(name)}, true) OVER ({window})" for name in columns}

    split_key_rows = bucketed.where(buckets.is_split(F.col("_bucket")))
    last_values = _last_non_null_values(
        split_key_rows, [key, "_bucket"], order_by, columns
    )
    bucket_window = f"PARTITION BY {quoted(key)} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seeds = with_sql_columns(
        last_values, {**build_fill_exprs(bucket_window), "_is_row": "false"}
    )

    seeded = with_sql_columns(bucketed, {"_is_row": "true"}).unionByName(
        seeds, allowMissingColumns=True
    )
    row_window = f"PARTITION BY {quoted(key)}, _bucket ORDER BY _is_row, {order_sql} ROWS UNBOUNDED PRECEDING"
    return select_columns(
        with_sql_columns(seeded, build_fill_exprs(row_window)).where("_is_row"),
        df.columns,
    )


def _last_non_null_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's last non-null value per key.

    Only the last row with each null pattern can contribute, so deduplicating first keeps the wide aggregation small.
    """
    null_mask = (
        "concat("
        + ", ".join(f"if({quoted(name)} IS NULL, '-', '+')" for name in columns)
        + ")"
    )
    candidates = keep_first(
        with_sql_columns(df, {"_gaps": null_mask}),
        [*keys, "_gaps"],
        [F.desc(name) for name in order_by],
    )
    sort_key = struct_of(map(quoted, order_by))
    last_value_exprs = {
        name: f"max_by({quoted(name)}, if({quoted(name)} IS NULL, NULL, {sort_key}))"
        for name in columns
    }
    return aggregate(candidates, keys, last_value_exprs)
