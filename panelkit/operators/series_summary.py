"""Vectorized clipping, inflation adjustment and summary statistics for many short series per row.

Spark evaluates array lambdas one element at a time, without code generation. For a client's 32 series, that costs
several times as much as the rest of the base table, so this step runs in NumPy over Arrow batches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.series import STATISTICS

SUMMARY_WIDTH = 2 + 2 * len(STATISTICS)

# Computing the statistics makes about ten copies of the input, so process and yield small slices to limit memory use.
SLICE_ROWS = 256


def summarize_series(
    amounts: Column,
    price_index: Column,
    series_counts: Column,
    floors: Sequence[float | None],
    caps: Sequence[float | None],
) -> Column:
    """Return an array column with `SUMMARY_WIDTH` values per series.

    These are the first non-null nominal (clipped) amount, the first non-null real amount (nominal divided by the
    price index), and then the nominal and real `STATISTICS`, as defined in `functions.series`.

    Each input column is an array with one entry per period: `amounts` holds one amount per series, `price_index`
    holds the period's price index, and `series_counts` holds the number of leading series that include the period.
    """
    lower_bounds = np.array([-np.inf if floor is None else floor for floor in floors])
    upper_bounds = np.array([np.inf if cap is None else cap for cap in caps])
    return F.arrow_udf(
        _make_batch_summarizer(lower_bounds, upper_bounds), "array<double>"
    )(F.flatten(amounts), price_index, series_counts)


def _make_batch_summarizer(lower_bounds: np.ndarray, upper_bounds: np.ndarray):
    """Build the function for the Arrow UDF. It and its helpers are closures so that they are pickled by value."""

    # Blocks have shape (row, period, series) and represent nulls as NaN.
    def take_at_periods(block: np.ndarray, period_indices: np.ndarray) -> np.ndarray:
        return np.take_along_axis(block, period_indices[:, None], axis=1)[:, 0]

    def compute_statistics(
        block: np.ndarray, include_mask: np.ndarray
    ) -> list[np.ndarray]:
        sorted_block = np.sort(block, axis=1)
        n = np.count_nonzero(~np.isnan(block), axis=1)
        total = np.nansum(sorted_block, axis=1)
        minimum = sorted_block[:, 0]
        maximum = take_at_periods(sorted_block, n - 1)
        mean = total / np.where(n > 0, n, np.nan)
        median = (
            take_at_periods(sorted_block, (n - 1) // 2)
            + take_at_periods(sorted_block, n // 2)
        ) / 2
        sum_of_squares = np.where(
            minimum == maximum,
            0.0,
            np.nansum((sorted_block - mean[:, None]) ** 2, axis=1),
        )
        n_nonzero = np.count_nonzero(include_mask & (block != 0), axis=1)
        return [
            total,
            maximum,
            minimum,
            mean,
            median,
            n_nonzero,
            sum_of_squares / np.where(n > 1, n - 1, np.nan),
        ]

    def summarize_slice(
        amounts: pa.Array, price_index: pa.Array, series_counts: pa.Array
    ) -> pa.Array:
        n_periods = price_index.value_lengths().to_numpy()
        period_mask = np.arange(n_periods.max(initial=1)) < n_periods[:, None]

        def to_padded_block(list_array: pa.Array, width: int) -> np.ndarray:
            block = np.full((*period_mask.shape, width), np.nan)
            block[period_mask] = (
                list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            )
            return block

        include_mask = to_padded_block(series_counts, 1) > np.arange(len(lower_bounds))
        nominal = np.where(
            include_mask,
            np.minimum(
                np.maximum(to_padded_block(amounts, len(lower_bounds)), lower_bounds),
                upper_bounds,
            ),
            np.nan,
        )
        real = nominal / to_padded_block(price_index, 1)
        first_values = [
            take_at_periods(block, np.isnan(block).argmin(axis=1))
            for block in (nominal, real)
        ]
        flat_values = np.stack(
            [
                *first_values,
                *compute_statistics(nominal, include_mask),
                *compute_statistics(real, include_mask),
            ],
            axis=2,
        ).ravel()
        offsets = (
            np.arange(len(period_mask) + 1, dtype=np.int32)
            * len(lower_bounds)
            * SUMMARY_WIDTH
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(flat_values, from_pandas=True)
        )

    def series_summary(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), SLICE_ROWS):
                yield summarize_slice(
                    *(column.slice(start, SLICE_ROWS) for column in columns)
                )

    return series_summary
