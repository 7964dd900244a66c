"""Detect benchmark items in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item inside a long document. Items are therefore
partitioned by size (Zhu et al., 2016), and for each partition, document signatures are computed over windows no longer
than its items. An item's minimum hash occurs in the document with probability equal to its containment c, and is then
also its window's minimum at least half of the time. Each hash function thus detects the item with probability at least
c / 2, regardless of document length or how the item is scattered. Every candidate is verified on the full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.words import (
    LETTERS_AND_DIGITS,
    RaggedArray,
    TokenizedTexts,
    filter_texts,
    map_texts,
    ranges,
)
from panelkit.operators.columns import aggregate, collect_aggregates
from panelkit.operators.ordering import with_running_sums
from panelkit.storage import spool

MATCH_SCHEMA = "doc_id long, item_id long, shared_shingles long, containment double"
PARTITION_RATIO = 4
FILTER_BITS = 20


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    A document matches an item if it contains at least `percent` percent of the item's shingles. `miss_chance` bounds
    the false negative probability at that threshold.
    """

    shingle_words: int = 5
    percent: int = 50
    miss_chance: float = 1e-6
    seed: int = 0

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return (
            TokenizedTexts.split(texts)
            .reduced_to(LETTERS_AND_DIGITS)
            .shingles(self.shingle_words)
        )

    @property
    def n_hashes(self) -> int:
        """The signature length needed to meet `miss_chance` at the minimum item-to-window similarity."""
        return math.ceil(math.log(self.miss_chance) / math.log(1 - self.percent / 200))

    def permutations(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hashed shingles for each MinHash permutation."""
        shingles_u32 = shingles.astype(np.uint32)
        for multiplier in np.random.default_rng(self.seed).integers(
            1 << 32, size=self.n_hashes, dtype=np.uint32
        ):
            yield shingles_u32 * (multiplier | 1)


@dataclass(frozen=True)
class SizePartition:
    """MinHash signatures for one size class of items, each with at least `window` shingles.

    Stores the sorted minimum hashes and their item indices for each hash function.
    """

    window: int
    minima: np.ndarray
    items: np.ndarray
    has_low_bits: np.ndarray

    @classmethod
    def build(
        cls,
        shingle_sets: RaggedArray,
        item_indices: np.ndarray,
        config: ContainmentConfig,
    ) -> Self:
        shingle_sets = shingle_sets.take(item_indices)
        window = int(shingle_sets.lengths.min())
        permutations = config.permutations(shingle_sets.values)
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes, shingle_sets.bounds[:-1])
                for hashes in permutations
            ]
        )
        has_low_bits = np.zeros(1 << FILTER_BITS, bool)
        has_low_bits[signatures % len(has_low_bits)] = True
        return cls(
            window,
            np.sort(signatures),
            item_indices[np.argsort(signatures)],
            has_low_bits,
        )

    def candidates(
        self, shingles: RaggedArray, config: ContainmentConfig
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (text row, item index) pairs where a text window and the item share a minimum hash."""
        n_windows = -(-shingles.lengths // self.window)
        rows = np.repeat(np.arange(len(shingles)), n_windows)
        starts = shingles.bounds[rows] + self.window * ranges(
            np.zeros_like(n_windows), n_windows
        )
        windows = shingles.values[
            np.minimum(
                starts + np.arange(self.window)[:, None], shingles.bounds[rows + 1] - 1
            )
        ]

        permutations = config.permutations(windows)
        for hashes, item_minima, items in zip(
            permutations, self.minima, self.items, strict=True
        ):
            window_minima = hashes.min(axis=0)
            filter_hits = np.flatnonzero(
                self.has_low_bits[window_minima & (len(self.has_low_bits) - 1)]
            )
            left, right = (
                np.searchsorted(item_minima, window_minima[filter_hits], side)
                for side in ("left", "right")
            )
            yield np.stack(
                [
                    np.repeat(rows[filter_hits], right - left),
                    items[ranges(left, right - left)],
                ],
                axis=1,
            )


@dataclass(frozen=True)
class BenchmarkIndex:
    item_ids: list[int | None]
    sets: RaggedArray
    partitions: list[SizePartition]
    containment: ContainmentConfig

    @classmethod
    def build(cls, items: pa.Table, config: ContainmentConfig) -> Self:
        shingle_sets = config.shingles(items["text"].combine_chunks()).distinct()
        size_bins = np.digitize(shingle_sets.lengths, PARTITION_RATIO ** np.arange(16))
        indices_by_bin = (
            np.flatnonzero(size_bins == size_bin)
            for size_bin in np.unique(size_bins[size_bins > 0])
        )
        partitions = [
            SizePartition.build(shingle_sets, item_indices, config)
            for item_indices in indices_by_bin
        ]
        return cls(items["item_id"].to_pylist(), shingle_sets, partitions, config)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield verified matches as (text row, item id, shared shingle count, containment)."""
        shingles = self.containment.shingles(texts)
        hits = (
            pairs
            for partition in self.partitions
            for pairs in partition.candidates(shingles, self.containment)
        )
        candidates = sorted(
            {(row, item_index) for pairs in hits for row, item_index in pairs.tolist()}
        )
        for row, pairs in groupby(candidates, itemgetter(0)):
            doc_hashes = np.sort(shingles[row])
            for _, item_index in pairs:
                item_hashes = self.sets[item_index]
                n_shared = int(
                    (
                        doc_hashes.take(
                            np.searchsorted(doc_hashes, item_hashes), mode="clip"
                        )
                        == item_hashes
                    ).sum()
                )
                if 100 * n_shared >= self.containment.percent * len(item_hashes):
                    yield row, self.item_ids[item_index], n_shared, n_shared / len(
                        item_hashes
                    )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return np.isin(
            np.arange(len(texts)), [row for row, *_ in self.search(texts)], invert=True
        )


def index_benchmark(
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = 8 << 20,
) -> Iterator[BenchmarkIndex]:
    """Index benchmark items in blocks of about `block_bytes` of text, each small enough to send to every task.

    Case, punctuation, null or empty items and extra columns are ignored, and items are deduplicated. An item shorter
    than one shingle is not evidence of contamination in a longer text, so it only matches a document with exactly the
    same words.
    """
    items = (
        benchmark.where("text != ''")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    n_blocks = math.ceil(
        collect_aggregates(items, {"total": "coalesce(sum(octet_length(text)), 1)"})[
            "total"
        ]
        / block_bytes
    )
    if n_blocks == 1:
        yield BenchmarkIndex.build(items.toArrow(), config)
        return
    offsets_df = spool(
        with_running_sums(
            items,
            [],
            ["item_id", "xxhash64(text)"],
            {"last_byte": "octet_length(text)"},
        )
    )
    for block in range(n_blocks):
        yield BenchmarkIndex.build(
            offsets_df.where(f"(last_byte - 1) DIV {block_bytes} = {block}").toArrow(),
            config,
        )


def find_leaks(documents: DataFrame, indexes: Iterable[BenchmarkIndex]) -> DataFrame:
    """Return `doc_id`, `item_id`, `shared_shingles` and `containment` for each benchmark item found in a document.

    Each index requires one scan of the corpus and no shuffle. Null and empty texts never match, duplicate rows
    produce duplicate matches, and extra columns are ignored.
    """

    def search_batch(index: BenchmarkIndex, batch: pa.RecordBatch) -> dict:
        matches = list(index.search(batch["text"]))
        rows, item_ids, shared_counts, scores = (
            zip(*matches, strict=True) if matches else ((),) * 4
        )
        doc_ids = batch["doc_id"].take(pa.array(rows, pa.int64()))
        return {
            "doc_id": doc_ids,
            "item_id": item_ids,
            "shared_shingles": shared_counts,
            "containment": scores,
        }

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return reduce(
        DataFrame.unionByName,
        (
            map_texts(texts, partial(search_batch, index), MATCH_SCHEMA)
            for index in indexes
        ),
    )


def drop_contaminated(
    documents: DataFrame, indexes: Iterable[BenchmarkIndex]
) -> DataFrame:
    """Drop the documents that `find_leaks` would match, preserving all columns."""
    return reduce(filter_texts, (index.is_clean for index in indexes), documents)


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and the maximum `containment` for each row."""
    leaks_by_doc = aggregate(
        leaks,
        ["doc_id"],
        {"items": "sort_array(collect_set(item_id))", "most": "max(containment)"},
    )
    report = documents.select("doc_id").join(leaks_by_doc, "doc_id", "left")
    return report.selectExpr(
        "doc_id",
        "most IS NOT NULL AS contaminated",
        "nvl(items, array()) AS item_ids",
        "nvl(most, 0D) AS containment",
    )
