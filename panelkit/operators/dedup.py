"""Deduplicate rows by key and report duplicate keys."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from panelkit.errors import DataCheckError
from panelkit.functions.sql import quoted, struct_of
from panelkit.operators.columns import aggregate, with_sql_columns
from panelkit.operators.ordering import top_k


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key in the given order, unlike `dropDuplicates`, which keeps an arbitrary row.

    Duplicates are also dropped map-side, so even a heavily skewed key shuffles only one row per map task.
    """
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def first_non_null(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with each column's earliest non-null value. Values may come from different rows."""
    first_value_exprs = {
        name: f"min_by({quoted(name)}, if({quoted(name)} IS NULL, NULL, {quoted(order_by)}))"
        for name in columns
    }
    return aggregate(df, keys, first_value_exprs)


def distinct_rows(
    df: DataFrame, columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return each distinct combination of `columns` with aggregates over its rows. Nulls compare as equal.

    Groups by a single struct because, with dozens of keys, Spark generates methods too long for the JIT compiler.
    """
    packed = with_sql_columns(df, {"_row": struct_of(map(quoted, columns))})
    return aggregate(packed, ["_row"], aggregates).select("_row.*", *aggregates)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str, watched: str
) -> DataFrame:
    """Return one summary row per duplicate key.

    `n_versions` counts the key's distinct rows, ignoring `order_by`. `n_watched` counts the distinct values of the
    `watched` column, including null. `first` and `last` are the minimum and maximum of `order_by`.
    """
    cols = [name for name in df.columns if name != order_by]
    rollup_exprs = {"n_rows": "sum(n_rows)", "first": "min(first)", "last": "max(last)"}
    versions = distinct_rows(
        df,
        cols,
        {"n_rows": "count(*)", "first": f"min({order_by})", "last": f"max({order_by})"},
    )
    by_value = aggregate(
        versions, [*keys, watched], {**rollup_exprs, "n_versions": "count(*)"}
    )
    by_key = aggregate(
        by_value,
        keys,
        {**rollup_exprs, "n_versions": "sum(n_versions)", "n_watched": "count(*)"},
    )
    return by_key.where("n_rows > 1")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DataCheckError` if any column name or key is duplicated."""
    if duplicate_cols := [
        name for name, count in Counter(df.columns).items() if count > 1
    ]:
        raise DataCheckError(f"Column names occur twice: {duplicate_cols}")
    if duplicate_key := df.groupBy(*keys).count().where("count > 1").first():
        raise DataCheckError(
            f"Expected one row per key, found {duplicate_key.asDict()}"
        )
