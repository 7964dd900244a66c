"""Summary statistics per group, with exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.series import STATISTICS
from panelkit.functions.sql import quoted
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    select_columns,
    unpivot_columns,
)
from panelkit.operators.quantiles import summarize
from panelkit.storage import materialize

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 50_000

# Maps each statistic to a SQL expression over the output of `summarize`. Nulls count as non-zero.
_STAT_TO_SUMMARY_COLUMN = {
    "sum": "total",
    "amax": "maximum",
    "amin": "minimum",
    "min": "minimum",
    "mean": "mean",
    "median": "median",
    "count_nonzero": "n_rows - n_zeros",
    "var": "variance",
    "nunique": "nunique",
}
GROUP_STATISTICS = ("sum", "amax", "amin", "mean", "median", "count_nonzero", "nunique")


def group_stats(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with `n_rows` and COLUMN___STAT for all `GROUP_STATISTICS`. Null keys are dropped."""
    unpivoted = unpivot_columns(
        df.dropna(subset=list(keys)), map(quoted, columns), keep=keys
    )
    group_cols = [*keys, "column_no"]
    distinct_counts = aggregate(
        unpivoted, group_cols, {"nunique": "count(DISTINCT value)"}
    )
    summary = summarize(unpivoted, group_cols, {"median": 0.5}).join(
        distinct_counts, group_cols
    )
    pivot_exprs = {
        f"{name}___{statistic}": f"max(if(column_no = {n}, {_STAT_TO_SUMMARY_COLUMN[statistic]}, NULL))"
        for n, name in enumerate(columns)
        for statistic in GROUP_STATISTICS
    }
    return aggregate(summary, keys, {"n_rows": "max(n_rows)", **pivot_exprs})


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return the most frequent keys with over `min_rows` rows, capped at `MAX_HOT_KEYS` so they can be broadcast.

    Any omitted key has at most `min_rows` rows, or at most 1 / `MAX_HOT_KEYS` of all rows.
    """
    frequent_keys = df.groupBy(key).count().where(f"count > {min_rows}")
    return materialize(
        frequent_keys.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS).select(key)
    )


def attach_group_stats(
    df: DataFrame, key: str, column: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add COLUMN_STAT for all `STATISTICS`, computed over each row's group. Rows with a null key are dropped.

    Regular keys use a single window. Hot keys get their statistics from a broadcast join to avoid shuffling their rows.
    """
    valid_df = df.dropna(subset=[key])
    value = quoted(column)
    over_clause = f"OVER (PARTITION BY {quoted(key)})"
    window_exprs = {
        f"{column}_sum": f"coalesce(sum({value}) {over_clause}, 0)",
        f"{column}_amax": f"max({value}) {over_clause}",
        f"{column}_min": f"min({value}) {over_clause}",
        f"{column}_mean": f"avg({value}) {over_clause}",
        f"{column}_median": f"percentile({value}, 0.5D) {over_clause}",
        f"{column}_count_nonzero": f"count_if(NOT {value} <=> 0) {over_clause}",
        f"{column}_var": f"var_samp({value}) {over_clause}",
    }
    hot_keys = find_hot_keys(valid_df, key, hot_key_rows)
    if hot_keys.isEmpty():
        return with_sql_columns(valid_df, window_exprs)

    regular_with_stats = with_sql_columns(
        valid_df.join(F.broadcast(hot_keys), key, "left_anti"), window_exprs
    )
    hot_df = valid_df.join(F.broadcast(hot_keys), key, "left_semi")
    summary = summarize(
        hot_df.selectExpr(quoted(key), f"{value} AS value"), [key], {"median": 0.5}
    )
    stats = with_sql_columns(
        summary,
        {
            f"{column}_{statistic}": _STAT_TO_SUMMARY_COLUMN[statistic]
            for statistic in STATISTICS
        },
    )
    hot_with_stats = hot_df.join(
        F.broadcast(select_columns(stats, [key, *window_exprs])), key
    )
    return select_columns(
        regular_with_stats.unionByName(hot_with_stats), [*df.columns, *window_exprs]
    )
