"""Population stability index (PSI): the drift of a column's distribution in each period relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.functions.sql import literal, literal_array, quoted
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    unpivot_columns,
    with_column_name,
)
from panelkit.operators.quantiles import summarize_at_positions
from panelkit.storage import materialize

N_BINS = 10
MIN_BIN_PROPORTION = 0.0001


def stability_index(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, `n_nulls` and `psi` for each `period` and column. Rows with a null period are the baseline.

    Numeric columns are binned at the baseline deciles. Categorical columns get one bin per baseline category and one
    for all unseen categories. Nulls have their own bin. Bin proportions are floored at `MIN_BIN_PROPORTION`. The PSI
    is null if the baseline is empty.
    """
    bin_exprs = [
        *_decile_bins(df.where("period IS NULL"), numeric_cols),
        *map(quoted, categorical_cols),
    ]
    # Wrap the bin in a struct to make it a null-safe join key.
    binned = with_sql_columns(
        unpivot_columns(df, bin_exprs, keep=["period"]), {"bin": "struct(value)"}
    )
    counts = materialize(
        aggregate(binned, ["period", "column_no", "bin"], {"n": "count(*)"})
    )
    period_sizes = dict(
        aggregate(counts.where("column_no = 0"), ["period"], {"n": "sum(n)"}).collect()
    )
    n_baseline = period_sizes.pop(None, None)

    expected = counts.where("period IS NULL").selectExpr(
        "column_no", "bin", f"n / {literal(n_baseline)} AS expected"
    )
    observed = counts.where("period IS NOT NULL").join(
        expected, ["column_no", "bin"], "left"
    )
    periods = (
        f"cast({literal_array(period_sizes)} AS array<{dict(df.dtypes)['period']}>)"
    )
    # A bin missing from a period affects PSI only if its baseline proportion exceeds the floor; at most 10,000 bins do.
    zero_count_bins = expected.where(f"expected > {MIN_BIN_PROPORTION}").selectExpr(
        "*", f"explode({periods}) AS period", "0L AS n"
    )
    pooled = with_sql_columns(
        observed, {"bin": "if(expected IS NULL AND bin.value IS NOT NULL, NULL, bin)"}
    ).unionByName(zero_count_bins)
    bin_stats = aggregate(
        pooled,
        ["period", "column_no", "bin"],
        {"n": "sum(n)", "expected": "max(expected)"},
    )

    period_size = f"map_from_arrays({periods}, cast({literal_array(period_sizes.values())} AS array<bigint>))[period]"
    observed_prop = f"greatest(n / {period_size}, {MIN_BIN_PROPORTION}D)"
    expected_prop = f"greatest(double(expected), {MIN_BIN_PROPORTION}D)"
    metric_exprs = {
        "n_rows": "sum(n)",
        "n_nulls": "sum(if(bin IS NOT NULL AND bin.value IS NULL, n, 0))",
        "psi": (
            f"sum(({observed_prop} - {expected_prop}) * ln({observed_prop} / {expected_prop}))"
            if n_baseline
            else "double(NULL)"
        ),
    }
    return with_column_name(
        aggregate(bin_stats, ["period", "column_no"], metric_exprs),
        [*numeric_cols, *categorical_cols],
    )


def _decile_bins(baseline: DataFrame, numeric_cols: Sequence[str]) -> list[str]:
    """Build SQL per column that counts the baseline decile edges below a value. Edges are exact, not interpolated."""
    edge_ranks = {
        f"edge{k}": f"(({k} * n_values + {N_BINS - 1}) DIV {N_BINS} - 1)"
        for k in range(1, N_BINS)
    }
    unpivoted = unpivot_columns(
        baseline, (f"double({quoted(name)})" for name in numeric_cols)
    )
    decile_rows = summarize_at_positions(unpivoted, ["column_no"], edge_ranks).collect()
    edges = {row.column_no: [row[edge] for edge in edge_ranks] for row in decile_rows}

    def build_bin_expr(column_no: int, name: str) -> str:
        indicators = (
            f"int({name} > {literal(edge)})"
            for edge in edges.get(column_no, ())
            if edge is not None
        )
        return f"string(if({name} IS NULL, NULL, {' + '.join(indicators) or 0}))"

    return [
        build_bin_expr(column_no, quoted(name))
        for column_no, name in enumerate(numeric_cols)
    ]
