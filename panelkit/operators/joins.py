"""Join helpers for size-based broadcasting and column name collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.columns import drop_columns, select_columns

MAX_BROADCAST_ROWS = 100_000


def has_at_most_rows(df: DataFrame, n_rows: int) -> bool:
    """Check whether `df` has at most `n_rows` rows, reading no more than `n_rows` + 1."""
    return df.select().offset(n_rows).isEmpty()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `max_rows` rows.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if has_at_most_rows(df, max_rows) else df


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table. Its non-key columns are appended and replace any columns of the same name."""
    left = drop_overlapping_columns(df, lookup, keys)
    joined = left.join(broadcast_if_small(lookup), list(keys), "left")
    return select_columns(
        joined, [*left.columns, *(name for name in lookup.columns if name not in keys)]
    )


def drop_overlapping_columns(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the non-key columns that also exist in `other`, so that `other` takes precedence in a join."""
    return drop_columns(df, overlapping_columns(df, other, keys))


def overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [name for name in left.columns if name in right.columns and name not in keys]


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join two DataFrames, adding suffixes to disambiguate overlapping non-key columns."""
    overlapping = overlapping_columns(left, right, keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, list(keys), how)
