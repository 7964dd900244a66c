"""Approximate distinct counts and quantiles from a single scan that shuffles only sketches.

Sketches are merged in two stages. With a single stage, one task would have to fetch a sketch from each of the
hundreds of thousands of tasks that scan a large table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from panelkit.functions.sql import array_of, literal_array, quoted
from panelkit.operators.columns import aggregate, with_sql_columns

MERGE_SHARDS = 512

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of size k has a normalized rank error below about 3 / k, with 99% confidence.
QUANTILE_SKETCH_SIZE = 1_000


def _shard_sketches(
    df: DataFrame, groups: Sequence[str], exprs: Iterable[str], sketch_template: str
) -> DataFrame:
    """Build a sketch per group, shard and `column_no`. `sketch_template` is a SQL aggregate with `{0}` as its input."""
    sketch_array = array_of(
        f"struct(count({expr}) AS n_values, {sketch_template.format(expr)} AS sketch)"
        for expr in exprs
    )
    sharded = with_sql_columns(df, {"_shard": f"spark_partition_id() % {MERGE_SHARDS}"})
    shard_sketches = aggregate(sharded, [*groups, "_shard"], {"parts": sketch_array})
    return shard_sketches.selectExpr(
        *map(quoted, groups), "posexplode(parts) AS (column_no, part)"
    )


def estimate_distinct(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """Return the exact non-null count (`n_values`) and `approx_distinct` per expression, keyed by `column_no`."""
    # Hash the values first, since the HLL sketch does not support doubles, dates or empty strings.
    sketch_template = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {DISTINCT_SKETCH_BITS})"
    merge_exprs = {
        "n_values": "sum(part.n_values)",
        "approx_distinct": "hll_sketch_estimate(hll_union_agg(part.sketch))",
    }
    return aggregate(
        _shard_sketches(df, [], exprs, sketch_template), ["column_no"], merge_exprs
    )


def estimate_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    exprs: Iterable[str],
    probabilities: Sequence[float],
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Return the exact `n_values` and quantile `estimates` per group and expression (`column_no`) with non-null values.

    Each estimate is a value from the input. Sketches are randomized, so materialize the result before reusing it.
    """
    shard_sketches = _shard_sketches(
        df, groups, exprs, f"kll_sketch_agg_double(double({{0}}), {sketch_size})"
    )
    ranks = literal_array(map(float, probabilities))
    merge_exprs = {
        "n_values": "sum(part.n_values)",
        "estimates": f"kll_sketch_get_quantile_double(kll_merge_agg_double(part.sketch, {sketch_size}), {ranks})",
    }
    return aggregate(
        shard_sketches.where("part.n_values > 0"), [*groups, "column_no"], merge_exprs
    )
