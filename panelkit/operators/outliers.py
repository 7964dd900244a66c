"""Fit and apply outlier floors and caps for numeric columns. Each method fits all of its columns together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelkit.functions.scalars import clip_to_bounds
from panelkit.functions.sql import literal, quoted
from panelkit.operators.columns import (
    with_sql_columns,
    collect_aggregates,
    unpivot_columns,
)
from panelkit.operators.quantiles import summarize

SIGMAS = 3.0


@dataclass(frozen=True)
class Bounds:
    """Per-column floors and caps, where None means unbounded. A cap below its floor takes precedence."""

    floors: dict[str, float | None]
    caps: dict[str, float | None]

    def clip(self, df: DataFrame) -> DataFrame:
        """Cast the columns to double and clip them to their bounds. Nulls are preserved and no rows are dropped."""
        return with_sql_columns(
            df,
            {
                name: clip_to_bounds(
                    f"double({quoted(name)})", literal(floor), literal(self.caps[name])
                )
                for name, floor in self.floors.items()
            },
        )


def sigma_bounds(
    df: DataFrame, floors: Mapping[str, float], sigmas: float = SIGMAS
) -> Bounds:
    """Set each column's cap to `sigmas` sample standard deviations of its floored values. The mean is not added."""
    floored_exprs = {
        name: clip_to_bounds(quoted(name), literal(floor), "NULL")
        for name, floor in floors.items()
    }
    return Bounds(dict(floors), _sigma_caps(df, floored_exprs, sigmas))


def count_floors_passed(floors: Mapping[str, float]) -> str:
    """Build SQL that counts the columns, in order, before the first one that is null or below its floor."""
    when_clauses = " ".join(
        f"WHEN {quoted(name)} IS NULL OR {quoted(name)} < {literal(floor)} THEN {i}"
        for i, (name, floor) in enumerate(floors.items())
    )
    return f"CASE {when_clauses} ELSE {len(floors)} END"


def sequential_sigma_bounds(
    df: DataFrame, floors: Mapping[str, float], sigmas: float = SIGMAS
) -> Bounds:
    """Compute the bounds used by `drop_below_then_cap`.

    Each cap uses the column's values strictly above the floor, in rows that passed the filters on earlier columns.
    Counting the filters each row passes lets a single aggregation replace the sequence of filters.
    """
    filtered_exprs = {
        name: f"if(_passed > {i} AND {quoted(name)} > {literal(floor)}, {quoted(name)}, NULL)"
        for i, (name, floor) in enumerate(floors.items())
    }
    return Bounds(
        dict(floors),
        _sigma_caps(
            with_sql_columns(df, {"_passed": count_floors_passed(floors)}),
            filtered_exprs,
            sigmas,
        ),
    )


def drop_below_then_cap(
    df: DataFrame, floors: Mapping[str, float], sigmas: float = SIGMAS
) -> DataFrame:
    """For each column in order, drop rows where it is null or below the floor, then cap the remaining values."""
    return sequential_sigma_bounds(df, floors, sigmas).clip(
        df.where(f"{count_floors_passed(floors)} = {len(floors)}")
    )


def quantile_bounds(
    df: DataFrame, columns: Sequence[str], lower: float = 0.05, upper: float = 0.95
) -> Bounds:
    """Compute each column's bounds from its exact `lower` and `upper` quantiles."""
    unpivoted = unpivot_columns(df, (f"double({quoted(name)})" for name in columns))
    quantile_rows = summarize(
        unpivoted, ["column_no"], {"low": lower, "high": upper}
    ).collect()
    return Bounds(
        dict.fromkeys(columns)
        | {columns[row.column_no]: row.low for row in quantile_rows},
        dict.fromkeys(columns)
        | {columns[row.column_no]: row.high for row in quantile_rows},
    )


def _sigma_caps(
    df: DataFrame, exprs: Mapping[str, str], sigmas: float
) -> dict[str, float | None]:
    return collect_aggregates(
        df,
        {
            name: f"{literal(float(sigmas))} * stddev_samp({expr})"
            for name, expr in exprs.items()
        },
    )
