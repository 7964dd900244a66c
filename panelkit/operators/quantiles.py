"""Exact quantiles and moments for arbitrarily large groups, computed in two scans.

Spark's `percentile` holds all of a group's distinct values in one task. Here, the first scan builds a histogram of
narrow value bands to locate the band containing each target rank. The second scan shuffles only those bands' values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.series import linear_interpolate
from panelkit.functions.sql import literal, quoted
from panelkit.operators.columns import aggregate, with_sql_columns, collect_aggregates
from panelkit.operators.joins import MAX_BROADCAST_ROWS
from panelkit.operators.ordering import (
    MAX_BUCKET_ROWS,
    with_running_sums,
    exclusive_cumsum,
    partition_total,
    inclusive_cumsum,
)
from panelkit.storage import materialize

# Log-scale bands are under 1% wide and preserve sort order. Fewer than 200,000 bands cover all doubles.
_BAND_EXPR = "floor(signum(value) * ln(1 + abs(double(value))) * 128)"

MOMENTS = (
    "n_rows",
    "n_values",
    "n_zeros",
    "total",
    "mean",
    "variance",
    "minimum",
    "maximum",
)


def summarize(
    df: DataFrame,
    groups: Sequence[str],
    quantiles: Mapping[str, float],
    max_band_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return one row per group with the `MOMENTS` of its `value` column and one column per named quantile.

    Quantiles use linear interpolation and `variance` is the sample variance. All statistics except `n_rows` ignore
    nulls. Rows with a null group key are dropped.
    """
    positions = {
        name: f"({literal(float(q))} * (n_values - 1))" for name, q in quantiles.items()
    }
    return summarize_at_positions(df, groups, positions, max_band_rows)


def summarize_at_positions(
    df: DataFrame,
    groups: Sequence[str],
    positions: Mapping[str, str],
    max_band_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Like `summarize`, but for zero-based positions in sort order, given as SQL over the group's `n_values`."""
    groups = list(groups)
    banded = df.dropna(subset=groups).selectExpr(
        *map(quoted, groups), "value", f"{_BAND_EXPR} AS band"
    )
    summary = materialize(_locate_ranks(banded, groups, list(positions.values())))
    bands = summary.selectExpr(*map(quoted, groups), "n_values", "inline(bands)")
    ranked = _rank_candidates(banded, bands, [*groups, "band"], max_band_rows)

    def value_at_rank(rank: str) -> str:
        return f"max(if({_contains_rank(rank)}, double(value), NULL))"

    quantile_exprs = {
        name: linear_interpolate(
            value_at_rank(f"floor({position})"),
            value_at_rank(f"ceil({position})"),
            position,
        )
        for name, position in positions.items()
    }
    quantiles = aggregate(ranked, [*groups, "n_values"], quantile_exprs).drop(
        "n_values"
    )
    return summary.join(quantiles, groups, "left").select(*groups, *MOMENTS, *positions)


def _contains_rank(rank: str) -> str:
    """Build a SQL predicate that checks whether a zero-based rank is in the range [`below`, `below` + `size`)."""
    return f"({rank} >= below AND {rank} < below + size)"


def _locate_ranks(
    banded: DataFrame, groups: list[str], positions: Sequence[str]
) -> DataFrame:
    """Compute each group's moments and find the `bands` (at most two) that bracket each target position."""
    histogram = aggregate(
        banded,
        [*groups, "band"],
        {
            "n_rows": "count(*)",
            "size": "count(value)",
            "n_zeros": "count_if(value = 0)",
            "total": "sum(value)",
            "spread": "var_pop(value)",
            "minimum": "min(value)",
            "maximum": "max(value)",
        },
    )
    window = Window.partitionBy(*groups).orderBy("band")
    cumulative_histogram = histogram.withColumns(
        {
            "below": exclusive_cumsum("size", window),
            "n_values": partition_total("size", window),
            "mean": F.try_divide(
                partition_total("total", window), partition_total("size", window)
            ),
        }
    )
    is_target_band = " OR ".join(
        _contains_rank(f"{round_fn}({position})")
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    sum_of_squares = "if(min(minimum) = max(maximum), 0D, sum(size * (spread + pow(try_divide(total, size) - mean, 2))))"
    return aggregate(
        cumulative_histogram,
        groups,
        {
            "n_rows": "sum(n_rows)",
            "n_values": "sum(size)",
            "n_zeros": "sum(n_zeros)",
            "total": "coalesce(sum(total), 0)",
            "mean": "max(mean)",
            "variance": f"if(sum(size) > 1, {sum_of_squares} / (sum(size) - 1), NULL)",
            "minimum": "min(minimum)",
            "maximum": "max(maximum)",
            "bands": f"collect_list(if({is_target_band}, struct(band, below, size, minimum < maximum AS varies), NULL))",
        },
    )


def _rank_candidates(
    banded: DataFrame, bands: DataFrame, band_keys: list[str], max_band_rows: int
) -> DataFrame:
    """Return each distinct value in `bands` with its frequency (`size`) and the count of smaller values (`below`)."""
    band_stats = collect_aggregates(
        bands,
        {"n_bands": "count(*)", "largest": "coalesce(max(if(varies, size, 1)), 0)"},
    )
    bands = bands.drop("size", "varies")
    if band_stats["n_bands"] <= MAX_BROADCAST_ROWS:
        bands = F.broadcast(bands)
    candidates = aggregate(
        banded.join(bands, band_keys),
        [*band_keys, "n_values", "below", "value"],
        {"size": "count(*)"},
    )
    if band_stats["largest"] <= max_band_rows:
        ranked = candidates.withColumn(
            "reached",
            inclusive_cumsum("size", Window.partitionBy(*band_keys).orderBy("value")),
        )
    else:
        ranked = with_running_sums(
            materialize(candidates), band_keys, ["value"], {"reached": "size"}
        )
    return with_sql_columns(ranked, {"below": "below + reached - size"})
