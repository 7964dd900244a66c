"""Mix data sources by weight, matching each source's target word count as closely as possible.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a subset-sum problem
over its document lengths. This is solved on the length histogram rather than on individual documents, and a seeded
ordering then determines which documents of each length are sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.sql import literal_array
from panelkit.operators.columns import aggregate, collect_aggregates
from panelkit.operators.ordering import with_row_numbers, with_running_sums
from panelkit.storage import ScratchSpace, spool

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KNAPSACK_WORDS = 1 << 14
SAMPLING_BUCKET_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. `budget` times the corpus word count is split by weight, capping each source at `max_epochs`."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = spool(documents.select("source").distinct())
    numbered = with_row_numbers(
        sources, [], ["source IS NULL", "coalesce(source, '')"], "place", start=0
    )
    return numbered.selectExpr(
        "source",
        f"{literal_array(map(float, weights))}[int(place % {len(weights)})] AS weight",
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build a per-document sampling plan: `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.

    Sizes are in words, and `source_size` and `target` are per-source totals. Null counts as its own source, and sources
    without a positive weight are not sampled. A null text has size 0, and documents without words are not sampled.
    Rows that share `doc_id` and `source` count as one document, with their sizes summed. Other columns are ignored.
    The plan does not depend on partitioning.
    """
    # Wrap the source in a struct to make it a null-safe join key.
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    row_sizes = documents.select(
        "doc_id", F.struct("source").alias("origin"), word_count.alias("size")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        doc_sizes = scratch.spool(
            aggregate(row_sizes, ["doc_id", "origin"], {"size": "sum(size)"})
        )
        histogram = scratch.spool(
            aggregate(doc_sizes, ["origin", "size"], {"n_documents": "count(*)"})
        )
        quotas = scratch.spool(
            _compute_sampling_quotas(
                histogram.join(
                    _compute_source_targets(histogram, weights, config, scratch),
                    "origin",
                ),
                config.seed,
            )
        )

        hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
        bucket = F.shiftright("draw", 64 - SAMPLING_BUCKET_BITS)
        ranked = with_running_sums(
            hashed, ["origin", "size"], ["draw", "doc_id"], {"place": "1"}, bucket
        )
        copies = F.expr("if(size = 0, 0, epochs + int(place <= n_extra))")
        plan = ranked.join(quotas, ["origin", "size"]).withColumn("copies", copies)
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "origin.source",
        ]
        return spool(plan.selectExpr(*columns))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned copy, numbered from 1 in `epoch`. Any existing `epoch` column is replaced."""
    selected = (
        plan.where("copies > 0")
        .select("doc_id", "source", "copies")
        .hint("shuffle_hash")
    )
    df = documents.drop("epoch")
    join_condition = df["doc_id"].eqNullSafe(selected["doc_id"]) & df[
        "source"
    ].eqNullSafe(selected["source"])
    return df.join(selected, join_condition).select(
        df["*"], F.explode(F.sequence(F.lit(1), selected["copies"])).alias("epoch")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess from capped sources to the others."""
    source_sizes = aggregate(
        histogram, ["origin"], {"source_size": "sum(size * n_documents)"}
    )
    weights_by_source = weights.where("weight > 0").groupBy(
        F.struct("source").alias("origin")
    )
    weighted = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    cap = F.expr(f"if(weight IS NULL, 0, {config.max_epochs} * source_size)")
    sources = scratch.spool(weighted.withColumn("cap", cap).fillna({"weight": 0}))

    words_per_weight = 0.0
    while True:
        is_capped = f"cap <= weight * {words_per_weight!r}D"
        remaining_budget = (
            f"{config.budget!r}D * sum(source_size) - sum(if({is_capped}, cap, 0))"
        )
        next_estimate = collect_aggregates(
            sources,
            {
                "level": f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
            },
        )["level"]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.selectExpr(
                "origin",
                "source_size",
                f"least(double(cap), weight * {words_per_weight!r}D) AS target",
            )
        words_per_weight = next_estimate


def _compute_sampling_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add the source's number of full `epochs`, and `n_extra`, how many documents of each length get an extra copy.

    A source of n words has at most sqrt(2n) distinct lengths, so each `applyInArrow` group stays small.
    """

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source = table.slice(0, 1).to_pylist()[0]
        epochs, remainder = divmod(
            round(source["target"]), max(source["source_size"], 1)
        )
        rng = np.random.default_rng(
            [seed, xxhash.xxh3_64_intdigest(repr(source["origin"]).encode())]
        )
        extra_counts = fit_budget(
            table["size"].to_numpy(), table["n_documents"].to_numpy(), remainder, rng
        )
        return table.append_column(
            "epochs", [np.full(len(table), epochs, np.int32)]
        ).append_column("n_extra", [extra_counts])

    return histogram.groupBy("origin").applyInArrow(
        compute_source_quotas, f"{histogram.schema.toDDL()}, epochs int, n_extra long"
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to sample so that the total word count is closest to `budget`.

    Most of the budget is allocated proportionally, which preserves the length distribution, and a knapsack solver
    fills the remainder. The solver's reserve doubles until the fit is exact, or until it covers the whole budget or
    four times the longest document length.
    """
    total_words = max(int(lengths @ counts), 1)
    offset = rng.random()
    knapsack_reserve = KNAPSACK_WORDS
    while True:
        fraction = max(budget - knapsack_reserve, 0) / total_words
        selected_counts = np.diff(
            np.floor(np.cumsum(counts) * fraction + offset), prepend=0
        ).astype(np.int64)
        remainder = budget - int(lengths @ selected_counts)
        if remainder >= 0:
            selected_counts += bounded_knapsack(
                lengths, counts - selected_counts, remainder, rng
            )
            if lengths @ selected_counts == budget or knapsack_reserve >= min(
                budget, 4 * lengths.max()
            ):
                return selected_counts
        knapsack_reserve *= 2


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, up to `counts`, whose total length is closest to `target`. Ties go to the smaller total.

    Documents of each length are split into power-of-two chunks. Reachable sums are tracked in an integer bitset, and
    the chunk that first reached each sum is recorded for backtracking.
    """
    chunks = []
    for length_index in np.flatnonzero((lengths > 0) & (lengths < 2 * target)).tolist():
        remaining = min(
            int(counts[length_index]), 2 * target // int(lengths[length_index])
        )
        chunk_size = 1
        while remaining > 0:
            chunks.append((length_index, min(chunk_size, remaining)))
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
    rng.shuffle(chunks)

    reachable = 1
    range_mask = (1 << (2 * target + 1)) - 1
    backpointers = np.full(2 * target + 1, -1, np.int32)
    for chunk_index, (length_index, chunk_size) in enumerate(chunks):
        newly_reachable = (
            (reachable << (chunk_size * int(lengths[length_index])))
            & range_mask
            & ~reachable
        )
        backpointers[_set_bit_indices(newly_reachable)] = chunk_index
        reachable |= newly_reachable
        if backpointers[target] >= 0:
            break

    sums = _set_bit_indices(reachable)
    best_sum = sums[np.abs(sums - target).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while best_sum:
        length_index, chunk_size = chunks[backpointers[best_sum]]
        selected_counts[length_index] += chunk_size
        best_sum -= chunk_size * lengths[length_index]
    return selected_counts


def _set_bit_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes((bitset.bit_length() + 7) // 8, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))
