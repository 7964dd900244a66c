"""Exact top-k inner-product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size. Within a shard, each dimension's postings are grouped into
segments by quantized value. A query accumulates segments in descending order of score impact. The unread segments and
the quantization error bound each vector's score error. Traversal stops early only when these bounds leave few top-k
candidates, and only those candidates are rescored exactly.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import RaggedArray
from panelkit.operators.columns import collect_aggregates
from panelkit.operators.ordering import top_k

QUANTIZATION_LEVELS = 16
# Fractions of a query's postings after which the early stopping condition is checked.
EARLY_STOP_CHECKPOINTS = (0.5, 0.75, 0.9, 1.0)
RESCORE_FRACTION = 0.1
POSTINGS_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 256


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and a fixed-point `vector` with floor(scale * x) for each component x of `embedding`.

    Drops rows with a null id, a null embedding, or a null or non-finite component. Extra columns are ignored.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return embeddings.where(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


@dataclass(frozen=True)
class ImpactIndex:
    """Inverted index over one shard.

    Segment n lists the rows whose value in `dimensions[n]` is within `step / 2` of `impacts[n]`. Values that quantize
    to zero have no posting.
    """

    ids: np.ndarray
    vectors: np.ndarray
    step: float
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    postings: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        step = max(
            np.abs(vectors.astype(float)).max(initial=0) / QUANTIZATION_LEVELS, 1.0
        )
        levels = np.rint(vectors / step).astype(np.int8)
        rows, columns = np.nonzero(levels)
        keys = (
            columns * (2 * QUANTIZATION_LEVELS + 1)
            + levels[rows, columns]
            + QUANTIZATION_LEVELS
        )
        segments, sizes = np.unique(keys, return_counts=True)
        dimensions, shifted_levels = np.divmod(segments, 2 * QUANTIZATION_LEVELS + 1)
        postings = np.split(rows[np.argsort(keys, kind="stable")], np.cumsum(sizes))[
            :-1
        ]
        return cls(
            ids,
            vectors,
            step,
            dimensions,
            (shifted_levels - QUANTIZATION_LEVELS) * step,
            sizes,
            postings,
        )

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows, excluding `own_id`. Ties go to the smaller id."""
        rows = self.possible_members(query.astype(float), k, self.ids != own_id)
        scores = self.vectors[rows] @ query
        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of the top-k candidates left after pruning by score bounds."""
        candidates = np.flatnonzero(eligible_mask)
        contributions = query[self.dimensions] * self.impacts
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        if len(candidates) <= k or not len(order):
            return candidates

        cum_postings = np.cumsum(self.sizes[order])
        scores = np.where(eligible_mask, 0.0, -np.inf)
        start = 0
        for stop in np.unique(
            np.searchsorted(
                cum_postings, np.multiply(EARLY_STOP_CHECKPOINTS, cum_postings[-1])
            )
            + 1
        ):
            batch, unread, start = order[start:stop], order[stop:], stop
            rows = np.concatenate(
                [self.postings[segment] for segment in batch.tolist()]
            )
            np.add.at(scores, rows, np.repeat(contributions[batch], self.sizes[batch]))

            # A row has at most one posting per dimension, so each dimension's largest unread contribution bounds
            # how much it can still change the score.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self.dimensions[unread], np.abs(contributions[unread])
            )
            error_bound = (
                max_remaining.sum() + np.abs(query).sum() * self.step / 2
            ) * (1 + 1e-9)
            candidates = np.flatnonzero(
                scores + error_bound >= np.partition(scores, -k)[-k] - error_bound
            )
            if len(candidates) <= max(k, RESCORE_FRACTION * len(scores)):
                break
        return candidates


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_postings: int = POSTINGS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top k vectors, or all if fewer exist.

    Both inputs must be in `to_fixed_point` format. A query never matches its own id, and ties go to the smaller id.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the minimum vector. Fails if scores could
    overflow 64 bits. Each task processes one shard and one block of queries.
    """
    stats = collect_aggregates(
        vectors, {"postings": "count(*) * greatest(max(size(vector)), 1)"}
    )
    n_shards = max(math.ceil(stats["postings"] / shard_postings), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def bucket_and_replicate(
        df: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        key_exprs = [
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {hash_col}",
            f"explode(sequence(0, {n_copies - 1})) AS {copy_col}",
        ]
        return (
            df.groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .selectExpr("vec_id", "vector", *key_exprs)
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matrix, query_matrix = _to_padded_matrices(shard["vector"], block["vector"])
        index = ImpactIndex.build(shard["vec_id"].to_numpy(), matrix)
        results = [np.empty((3, 0), np.int64)]
        for query_id, query in zip(
            block["vec_id"].to_numpy(), query_matrix, strict=True
        ):
            ids, scores = index.search(query, k, query_id)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    shards = bucket_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    hits = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_hits = top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    ragged_arrays = [RaggedArray.from_arrow(column) for column in columns]
    width = max(rows.lengths.max(initial=0) for rows in ragged_arrays)
    matrices = [np.zeros((len(rows), width), np.int64) for rows in ragged_arrays]
    for matrix, rows in zip(matrices, ragged_arrays, strict=True):
        matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    if (
        math.prod(np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices)
        >= 2.0**63
    ):
        raise OverflowError(
            "Inner products may not fit 64 bits; use a smaller fixed-point scale"
        )
    return matrices
