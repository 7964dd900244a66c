"""NumPy operations must use little memory beyond their input batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
from panelkit.operators.series_summary import SUMMARY_WIDTH, _make_batch_summarizer

BATCH_ROWS = 10_000


def _measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _to_list_array(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True))


def test_series_summarizer_does_not_copy_full_batch():
    amounts = np.random.default_rng(1).random((BATCH_ROWS, 9, 16))
    amounts[::7, 3] = np.nan
    inputs = [
        _to_list_array(values)
        for values in (
            amounts,
            np.full((BATCH_ROWS, 9), 2.0),
            np.full((BATCH_ROWS, 9), 16),
        )
    ]
    summarize = _make_batch_summarizer(np.zeros(16), np.ones(16))
    n_rows, peak_bytes = _measure_peak_memory(
        lambda: sum(map(len, summarize([inputs, inputs])))
    )
    assert n_rows == 2 * BATCH_ROWS and peak_bytes < amounts.nbytes / 2

    summaries = (
        pa.concat_arrays(list(summarize([inputs])))
        .flatten()
        .to_numpy()
        .reshape(BATCH_ROWS, 16, SUMMARY_WIDTH)
    )
    assert np.array_equal(summaries[:, :, 1], amounts[:, 0] / 2)
    assert np.allclose(summaries[:, :, 2], np.nansum(amounts, axis=1))
