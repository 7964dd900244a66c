"""Scalable ranks and running sums for arbitrarily large groups.

A standard window processes each group in a single task. These operators range-partition the sort order into buckets
of similar size, apply the window within each bucket, and add offsets from a table with one row per group and bucket.

`order` is a list of SQL expressions, all ascending; negate a numeric expression to sort descending. Inputs are
scanned several times, so `materialize` any that are expensive to compute.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.sql import typed_literal, quoted, struct_of
from panelkit.operators.columns import aggregate, with_sql_columns

MIN_BUCKET_ROWS = 1_000
MAX_BUCKET_ROWS = 2_000_000
MAX_BUCKETS = 50_000
BUCKETS_PER_PARTITION = 8
SAMPLES_PER_BUCKET = 16


@dataclass(frozen=True)
class RangeBuckets:
    """Range boundaries for a sort order, stored as literals so bucketing is deterministic across task retries."""

    sort_key: Column
    cuts: Column
    n_cuts: int

    @classmethod
    def fit(
        cls, df: DataFrame, order: Sequence[str], bucket_rows: int = MAX_BUCKET_ROWS
    ) -> Self:
        """Estimate bucket boundaries from a bounded sample. They affect load balancing only, never the results."""
        sort_key = F.expr(
            struct_of(f"{expression} AS k{i}" for i, expression in enumerate(order))
        )
        keys = df.select(sort_key.alias("key"))
        n_rows = df.count()
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_buckets = max(
            BUCKETS_PER_PARTITION * n_partitions, n_rows // bucket_rows
        )
        n_buckets = min(target_buckets, n_rows // MIN_BUCKET_ROWS, MAX_BUCKETS)

        boundaries = []
        if n_buckets > 1:
            sample = keys.sample(
                min(1.0, n_buckets * SAMPLES_PER_BUCKET / n_rows), seed=0
            )
            boundaries_expr = f"filter(sort_array(collect_list(key)), (key, n) -> (n + 1) % {SAMPLES_PER_BUCKET} = 0)"
            boundaries = json.loads(
                sample.selectExpr(f"to_json({boundaries_expr})").first()[0]
            )
        return cls(
            sort_key,
            typed_literal(boundaries, f"array<{keys.dtypes[0][1]}>"),
            len(boundaries),
        )

    @property
    def number(self) -> Column:
        """The row's bucket ID: the number of boundaries at or below its sort key, found by binary search."""
        strides = [1 << power for power in reversed(range(self.n_cuts.bit_length()))]

        def binary_search(key: Column) -> Column:
            def advance(acc: Column, stride: Column) -> Column:
                return F.when(
                    F.get(self.cuts, acc + stride - 1) <= key, acc + stride
                ).otherwise(acc)

            return F.aggregate(typed_literal(strides, "array<int>"), F.lit(0), advance)

        # Pass the key as an argument: Spark's optimizer can miss a column that is only referenced inside a lambda.
        return F.transform(F.array(self.sort_key), binary_search)[0]

    def is_split(self, bucket_id: Column) -> Column:
        """Return whether rows with the same leading sort key as this row may span multiple buckets."""
        leading_key = self.sort_key["k0"]
        lower = F.get(self.cuts, bucket_id - 1)
        upper = F.get(self.cuts, bucket_id)
        return leading_key.eqNullSafe(lower["k0"]) | leading_key.eqNullSafe(upper["k0"])


def with_cell(df: DataFrame, groups: Sequence[str], bucket: Column) -> DataFrame:
    """Add `_cell`, a struct of the row's group and bucket. Using a struct makes it a null-safe join key."""
    group_key = F.expr(struct_of(map(quoted, groups)) if groups else "0")
    return df.withColumn(
        "_cell", F.struct(group_key.alias("group"), bucket.alias("bucket"))
    )


def per_cell(
    df: DataFrame, aggregates: Mapping[str, str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by `_cell` and `extra_keys`. Adds a `_group` column so that windows over it share one shuffle."""
    return with_sql_columns(
        aggregate(df, ["_cell", *extra_keys], aggregates), {"_group": "_cell.group"}
    )


def cell_window() -> WindowSpec:
    """Return a window over the output of `per_cell`, partitioned by group and ordered by bucket."""
    return Window.partitionBy("_group").orderBy("_cell.bucket")


def exclusive_cumsum(column: str | Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def inclusive_cumsum(column: str | Column, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def partition_total(column: str | Column, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def with_running_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, str],
    bucket: Column | None = None,
) -> DataFrame:
    """For each measure, add its inclusive running sum as NAME and its group total as NAME_total.

    The sort key must be unique within each group, and measures must be non-null. If the key distribution is known,
    pass a `bucket` expression that is non-decreasing in the sort order to skip sampling.
    """
    bucketed = with_cell(
        df, groups, RangeBuckets.fit(df, order).number if bucket is None else bucket
    )
    offsets = per_cell(
        bucketed, {name: f"sum({expr})" for name, expr in measures.items()}
    ).select(
        "_cell",
        F.struct(
            *(exclusive_cumsum(name, cell_window()).alias(name) for name in measures)
        ).alias("_before"),
        *(
            partition_total(name, cell_window()).alias(f"{name}_total")
            for name in measures
        ),
    )
    window = Window.partitionBy("_cell").orderBy(*map(F.expr, order))
    local_sums = bucketed.withColumns(
        {
            name: inclusive_cumsum(F.expr(expr), window)
            for name, expr in measures.items()
        }
    )
    running_sums = with_sql_columns(
        local_sums.join(offsets, "_cell"),
        {name: f"{name} + _before.{name}" for name in measures},
    )
    return running_sums.drop("_cell", "_before")


def with_row_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group."""
    numbered = with_running_sums(df, groups, order, {output_col: "1"}).drop(
        f"{output_col}_total"
    )
    return with_sql_columns(numbered, {output_col: f"{output_col} + {start - 1}"})


def with_tied_ranks(
    df: DataFrame, groups: Sequence[str], value: str, tiebreaker: str
) -> DataFrame:
    """Rank rows within each group by a non-null value, even when the data is heavily skewed toward one value.

    Adds `position`, the 1-based row number ordered by value and then tiebreaker; `first_tied` and `last_tied`, the
    first and last positions with the same value; and `group_size`.
    """
    buckets = RangeBuckets.fit(df, [value, tiebreaker])
    bucketed = with_cell(df, groups, buckets.number)
    # A value that spans a boundary gets its own subpartition in each bucket, so its counts can be summed across them.
    subpartitioned = bucketed.withColumn(
        "_part",
        F.struct(F.when(buckets.is_split(F.col("_cell.bucket")), F.expr(value))),
    )

    group_window = Window.partitionBy("_group").orderBy("_cell.bucket", "_lowest")
    tie_window = Window.partitionBy("_group", "_lowest")
    offsets = (
        per_cell(
            subpartitioned, {"_size": "count(*)", "_lowest": f"min({value})"}, ["_part"]
        )
        .withColumns(
            {
                "_before": exclusive_cumsum("_size", group_window),
                "group_size": partition_total("_size", group_window),
            }
        )
        .withColumn("_before_ties", F.min("_before").over(tie_window))
        .withColumn("_ties_elsewhere", F.sum("_size").over(tie_window) - F.col("_size"))
    )

    local_window = Window.partitionBy("_cell", "_part")
    local_ranks = subpartitioned.withColumns(
        {
            "position": F.row_number().over(
                local_window.orderBy(F.expr(value), F.expr(tiebreaker))
            ),
            "first_tied": F.rank().over(local_window.orderBy(F.expr(value))),
            "last_tied": F.count("*").over(local_window.orderBy(F.expr(value))),
        }
    )
    return local_ranks.join(offsets, ["_cell", "_part"]).selectExpr(
        *map(quoted, df.columns),
        "_before + position AS position",
        "_before_ties + first_tied AS first_tied",
        "_before_ties + _ties_elsewhere + last_tied AS last_tied",
        "group_size",
    )


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first `k` rows per group in the given order, with a 1-based row number in `output_col`.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at most `k` rows per
    group. This applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"{quoted(output_col)} <= {k}")
