"""Build a global capture index, ordered by URL key and timestamp, with an external merge sort.

Each batch is sorted locally and split at shared range boundaries. The runs for each key range are shuffled to one task
and merged with a loser tree. A boundary may fall within one URL's captures, so no range is too large for its task.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelkit.operators.ordering import RangeBuckets
from panelkit.storage import spool

INDEX_SORT_COLUMNS = ["url_key", "timestamp", "tiebreak"]
CAPTURES_PER_RANGE = 250_000

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style key, so that equivalent URLs and URLs from one site sort together.

    `https://www.Example.com:443/a?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`. Non-URL text is only lowercased.
    """
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?(:\d+)?/?([^?#]*)\??([^#]*)"
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, pattern, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    return F.when(host == "", lower_url).otherwise(
        F.concat_ws("", reversed_host, port, F.lit(")/"), path, sorted_query)
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs, buffering one item per run, with log2(k) comparisons per item. Ties go to the earlier run.

    Each internal node stores the run that lost its comparison. Advancing the winner updates only its leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_index: int) -> tuple:
        """Return the run's next entry, or a sentinel that sorts last if the run is exhausted."""
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    heads = [next_entry(run_index) for run_index in range(k)]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in reversed(range(1, k)):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )

    winner = winners[1] if k else None
    while k and not heads[winner][0]:
        yield heads[winner][1]
        heads[winner] = next_entry(winner)
        node = k + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner


def build_capture_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort the captures from `read_archives` into index order and number them globally and per URL key.

    Adds or replaces `url_key`, the 14-digit `timestamp`, the 0-based global `position`, the 1-based `capture_no` within
    the key, and the key's `n_captures`. Ties on key and timestamp are broken by page id, then by file and offset.
    Null URLs and timestamps sort first. Output rows are sorted within each key range.
    """
    added_cols = ["position", "capture_no", "n_captures"]
    sort_keys = {
        "url_key": url_key(F.col("url")),
        "timestamp": F.expr(
            "left(regexp_replace(coalesce(fetched_at, ''), '[^0-9]', ''), 14)"
        ),
        # Flip the id's sign bit so that its hex string sorts in numeric order.
        "tiebreak": F.expr(
            "format_string('%016x %s %016x', nvl(page_id ^ shiftleft(1L, 63), 0), file, `offset`)"
        ),
    }
    keyed_df = spool(captures.drop(*added_cols, "key_range").withColumns(sort_keys))
    buckets = RangeBuckets.fit(keyed_df, INDEX_SORT_COLUMNS, captures_per_range)
    bucketed_df = keyed_df.withColumn("key_range", buckets.number)
    range_offsets, split_key_offsets, split_key_totals = _compute_range_offsets(
        bucketed_df, buckets
    )

    def merge_range(group: pa.Table) -> pa.Table:
        key_range = group["key_range"][0].as_py()
        runs = group["run"].combine_chunks()
        rows = pa.Table.from_struct_array(runs.flatten())
        entries = list(
            zip(
                *(rows[name].to_numpy() for name in INDEX_SORT_COLUMNS),
                range(len(rows)),
                strict=True,
            )
        )
        run_ends = np.cumsum(runs.value_lengths()).tolist()
        merged = list(
            loser_tree_merge(
                [entries[start:end] for start, end in pairwise([0, *run_ends])]
            )
        )

        key_counts = Counter(entry[0] for entry in merged)
        capture_numbers, totals = [], []
        for key, count in key_counts.items():
            offset = split_key_offsets.get((key_range, key), 0)
            capture_numbers += range(offset + 1, offset + count + 1)
            totals += [split_key_totals.get(key, count)] * count
        ordered = rows.drop_columns("tiebreak").take([entry[-1] for entry in merged])
        positions = range_offsets[key_range] + np.arange(len(merged))
        return pa.table(
            [*ordered.columns, positions, capture_numbers, totals],
            [*ordered.column_names, *added_cols],
        )

    runs_df = bucketed_df.mapInArrow(
        _build_sorted_runs,
        StructType().add("key_range", "integer").add("run", ArrayType(keyed_df.schema)),
    )
    schema = ", ".join(
        [
            keyed_df.drop("tiebreak").schema.toDDL(),
            *(f"{name} long" for name in added_cols),
        ]
    )
    return runs_df.groupBy("key_range").applyInArrow(merge_range, schema)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch and emit one row per key range, containing that range's sorted run."""
    for batch in batches:
        run = batch.sort_by([(name, "ascending") for name in INDEX_SORT_COLUMNS])
        key_ranges, starts = np.unique(run["key_range"].to_numpy(), return_index=True)
        offsets = np.append(starts, len(run)).astype(np.int32)
        range_runs = pa.ListArray.from_arrays(
            offsets, run.drop_columns("key_range").to_struct_array()
        )
        yield pa.record_batch({"key_range": key_ranges, "run": range_runs})


def _compute_range_offsets(
    bucketed_df: DataFrame, buckets: RangeBuckets
) -> tuple[dict, dict, dict]:
    """Return each range's start position, plus per-range offsets and total counts for keys split across ranges.

    Collects at most three rows per range to the driver.
    """
    split_key = F.when(buckets.is_split(F.col("key_range")), F.col("url_key"))
    range_offsets = {}
    split_key_offsets = {}
    split_key_totals = Counter()
    position = 0
    for key_range, key, n in sorted(
        bucketed_df.groupBy("key_range", split_key).count().collect(), key=itemgetter(0)
    ):
        range_offsets.setdefault(key_range, position)
        position += n
        if key is not None:
            split_key_offsets[key_range, key] = split_key_totals[key]
            split_key_totals[key] += n
    return range_offsets, split_key_offsets, split_key_totals
