"""Draw a size-limited sample of full texts for training a small classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefilter to rows whose expected rank is below this multiple of the sample size, to keep the final sort small.
RANK_MARGIN = 3


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the number of distinct texts and total bytes collected for training."""

    max_texts: int
    max_bytes: int


def expected_rank(columns: Sequence[str], n_rows: Column | int, seed: int) -> Column:
    """Estimate a row's rank among `n_rows` rows ordered by a seeded hash of `columns`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1) / 2.0**63 * n_rows


def text_keys() -> list[Column]:
    """Return the `text_key` and `n_bytes` columns, used in place of `text` during sampling."""
    return [
        F.xxhash64("text").alias("text_key"),
        F.octet_length("text").alias("n_bytes"),
    ]


def balanced_sample(
    keys: DataFrame, documents: DataFrame, limits: SampleLimits, seed: int
) -> pa.Table:
    """Sample roughly the same number of rows per `label` from a DataFrame with `text_keys`, and attach their `text`.

    Classes with too few rows are included in full, and `n_of_label` is the class size before sampling. Duplicate texts
    count once, taking the maximum of each remaining column. The sample does not depend on partitioning.
    """
    max_aggs = [
        F.max(name).alias(name)
        for name in keys.columns
        if name not in ("label", "text_key")
    ]
    deduplicated = (
        keys.where("label IS NOT NULL AND n_bytes IS NOT NULL")
        .groupBy("label", "text_key")
        .agg(*max_aggs)
    )
    class_sizes = deduplicated.groupBy("label").agg(
        F.count("n_bytes").alias("n_of_label")
    )
    # Ordering by expected rank within each class interleaves the classes without computing exact ranks.
    rank = expected_rank(["text_key"], F.col("n_of_label"), seed)
    prefiltered = deduplicated.join(class_sizes, "label").where(
        rank < RANK_MARGIN * limits.max_texts
    )
    candidates = (
        prefiltered.orderBy(rank, "text_key", "label").limit(limits.max_texts).toArrow()
    )

    sizes = candidates["n_bytes"].to_numpy().astype(np.int64)
    within_limit = sizes <= limits.max_bytes
    sample = candidates.filter(
        pa.array(within_limit & (np.cumsum(sizes * within_limit) <= limits.max_bytes))
    )
    sample_keys = F.broadcast(
        documents.sparkSession.createDataFrame(sample.select(["text_key"]))
    )
    texts = (
        documents.select("text", *text_keys())
        .join(sample_keys, "text_key", "semi")
        .distinct()
        .toArrow()
    )
    return sample.append_column(
        "text", texts["text"].take(pc.index_in(sample["text_key"], texts["text_key"]))
    )
