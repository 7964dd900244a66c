"""Data profiling: table size, null counts, value frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from panelkit.functions.scalars import rounded_percentage
from panelkit.functions.sql import array_of, literal, literal_array, quoted, struct_of
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    reindex_by_column,
    collect_aggregates,
    columns_of_type,
    select_columns,
    unpivot_columns,
    with_column_name,
)
from panelkit.operators.dedup import distinct_rows
from panelkit.operators.ordering import with_row_numbers, with_running_sums
from panelkit.operators.quantiles import summarize
from panelkit.operators.sketches import estimate_distinct, estimate_quantiles
from panelkit.storage import materialize


def table_summary(
    df: DataFrame, distinct_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with row, column, cell and distinct row counts, plus an exact distinct count per named key set.

    Null counts as a value. Full rows are shuffled only once; the other counts are derived from the deduplicated rows.
    """
    keys = list(
        dict.fromkeys(name for names in distinct_keys.values() for name in names)
    )
    deduplicated = distinct_rows(df, df.columns, {"_copies": "count(*)"})
    key_counts = aggregate(
        deduplicated, keys, {"_copies": "sum(_copies)", "_versions": "count(*)"}
    )
    n_rows = "coalesce(sum(_copies), 0)"
    return aggregate(
        key_counts,
        [],
        {
            "n_rows": n_rows,
            "n_columns": literal(len(df.columns)),
            "n_cells": f"{n_rows} * {len(df.columns)}",
            **{
                name: f"count(DISTINCT {struct_of(map(quoted, names))})"
                for name, names in distinct_keys.items()
            },
            "n_distinct_rows": "coalesce(sum(_versions), 0)",
        },
    )


def null_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and null rate."""
    non_null_counts = array_of(f"count({quoted(name)})" for name in df.columns)
    counts = aggregate(df, [], {"n_rows": "count(*)", "known": non_null_counts})
    report = counts.selectExpr(
        "n_rows", "posexplode(known) AS (column_no, n_values)"
    ).selectExpr(
        "column_no",
        "n_rows - n_values AS n_nulls",
        "n_rows > n_values AS has_nulls",
        "try_divide(n_rows - n_values, n_rows) AS null_share",
    )
    return with_column_name(report, df.columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `frequency_rank` for each combination of non-null values, breaking ties by value."""
    counts = materialize(
        aggregate(df.dropna(subset=list(columns)), columns, {"n_rows": "count(*)"})
    )
    ranked = with_row_numbers(
        counts, [], ["-n_rows", *map(quoted, columns)], "frequency_rank"
    )
    return with_sql_columns(ranked, {"frequency_rank": "int(frequency_rank)"})


def text_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_no` and `value` (cast to string), including nulls."""
    unpivoted = unpivot_columns(df, (f"string({quoted(name)})" for name in columns))
    return aggregate(unpivoted, ["column_no", "value"], {"n_rows": "count(*)"})


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency, percentage and rank of every non-null value in each column."""
    counts = materialize(text_frequencies(df, columns).where("value IS NOT NULL"))
    ranked = with_running_sums(
        counts, ["column_no"], ["-n_rows", "value"], {"place": "1", "seen": "n_rows"}
    )
    shares = ranked.selectExpr(
        "column_no",
        "value AS value_text",
        "n_rows",
        f"{rounded_percentage('n_rows', 'seen_total')} AS percentage",
        "int(place) AS frequency_rank",
    )
    return with_column_name(shares, columns)


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns as strings: row, non-null and distinct counts, and the mode (the smallest value if tied)."""
    stats = aggregate(
        text_frequencies(df, columns),
        ["column_no"],
        {
            "n_rows": "sum(n_rows)",
            "n_values": "sum(if(value IS NULL, 0, n_rows))",
            "n_distinct": "count(value)",
            "top": "min(if(value IS NULL, NULL, struct(-n_rows AS rarity, value)))",
        },
    )
    summary = with_sql_columns(
        stats, {"top_value": "top.value", "top_count": "-top.rarity"}
    ).drop("top")
    return reindex_by_column(summary, columns).fillna(
        0, ["n_rows", "n_values", "n_distinct"]
    )


def column_distributions(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per numeric column with its moments and the named exact quantiles."""
    unpivoted = unpivot_columns(df, (f"double({quoted(name)})" for name in columns))
    return reindex_by_column(summarize(unpivoted, ["column_no"], quantiles), columns)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    return column_distributions(
        df, columns, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    ).selectExpr(
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "mean AS mean_value",
        "sqrt(variance) AS std_value",
        "minimum AS min_value",
        "p25",
        "p50",
        "p75",
        "maximum AS max_value",
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Profile numeric columns with `describe_numeric` and all others with `describe_text`, adding `data_type`."""
    numeric_cols = columns_of_type(df, NumericType)
    other_cols = [name for name in df.columns if name not in numeric_cols]
    numeric_stats = describe_numeric(df, numeric_cols)
    text_stats = describe_text(df, other_cols).drop("n_rows")
    summary = numeric_stats.unionByName(text_stats, allowMissingColumns=True)
    type_map = f"map_from_arrays({literal_array(df.columns)}, {literal_array(dtype for _, dtype in df.dtypes)})"
    with_types = with_sql_columns(summary, {"data_type": f"{type_map}[column_name]"})
    return select_columns(
        with_types, ["column_name", "data_type", *summary.columns[1:]]
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return reindex_by_column(
        estimate_distinct(df, map(quoted, df.columns)), df.columns
    ).fillna(0)


def approx_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact `n_values` and a sketch-based `estimate` per group, non-empty column and percentile."""
    quantiles = estimate_quantiles(
        df,
        groups,
        map(quoted, columns),
        [percentile / 100 for percentile in percentiles],
    )
    estimates = quantiles.selectExpr(
        "*", "posexplode(estimates) AS (n, estimate)"
    ).selectExpr(
        *groups,
        "column_no",
        f"{literal_array(percentiles)}[n] AS pct",
        "n_values",
        "estimate",
    )
    return with_column_name(estimates, columns)


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast floating-point columns to `bigint` when every value is an integer that fits in 64 bits."""

    def fits_bigint(name: str) -> str:
        return f"{name} = rint({name}) AND {name} >= {literal(-(2.0**63))} AND {name} < {literal(2.0**63)}"

    float_cols = columns_of_type(df, DoubleType, FloatType)
    can_cast = collect_aggregates(
        df,
        {
            name: f"coalesce(bool_and({fits_bigint(quoted(name))}), true)"
            for name in float_cols
        },
    )
    return with_sql_columns(
        df, {name: f"bigint({quoted(name)})" for name in float_cols if can_cast[name]}
    )
