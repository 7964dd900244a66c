"""Near-duplicate detection using one-permutation MinHash with optimal densification.

Each shingle is hashed once and assigned to one bin; the signature holds the minimum of each bin (Li, Owen and Zhang,
2012). An empty bin copies the value of a non-empty bin, found with a per-bin probe sequence (Shrivastava, 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.linking import JaccardLinker, get_candidate_nodes, star_edges
from panelkit.llm.words import GOLDEN, RaggedArray, TokenizedTexts, map_texts, mix64
from panelkit.operators.ordering import top_k
from panelkit.storage import ScratchSpace, spool

EMPTY_BIN = np.iinfo(np.uint64).max
SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
)


@dataclass(frozen=True)
class DocumentMinHash:
    """MinHash LSH for documents. The default bands miss 1 in 50,000 pairs at exactly 75% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 40
    band_bins: int = 5

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return TokenizedTexts.split(texts).shingles(self.shingle_words).distinct()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature (a row of bin minima) per set. All sets must be non-empty."""
        n_bins = self.n_bands * self.band_bins
        minima = np.full((len(sets), n_bins), EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima.ravel(),
            sets.owners * n_bins + _bin_index(sets.values, n_bins),
            sets.values,
        )
        return densify_signatures(minima)

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return each set's LSH bucket keys, one per band. Empty sets have no buckets."""
        has_shingles = sets.lengths > 0
        keys = band_keys(
            self.signatures(sets.take(np.flatnonzero(has_shingles))), self.n_bands
        )
        return RaggedArray.of_lengths(keys.ravel(), has_shingles * self.n_bands)


def densify_signatures(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins (marked by the dtype's maximum value) in place. Each row must have a non-empty bin."""
    n_bins = minima.shape[1]
    is_filled = minima != np.iinfo(minima.dtype).max
    rows, bins = np.nonzero(~is_filled)
    probes = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        probes = mix64(probes + GOLDEN)
        source_bins = _bin_index(probes, n_bins)[bins]
        found = is_filled[rows, source_bins]
        minima[rows[found], bins[found]] = minima[rows[found], source_bins[found]]
        rows, bins = rows[~found], bins[~found]
    return minima


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per band for each signature."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = np.arange(n_bands, dtype=np.uint64)
    for position in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, position])
    return keys


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (hashes % np.uint64(n_bins)).astype(np.int64)


def near_duplicate_groups(
    documents: DataFrame, minhash: DocumentMinHash = DocumentMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` for each row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size yields one shingle.
    Null texts and texts without words match nothing. Rows sharing an id are treated as one document. Rows with a null
    id are kept and have a null component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "set_digest": [
                xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
            ],
            "buckets": minhash.buckets(sets).to_arrow(),
        }

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        return {
            "node": batch["node"],
            "content": minhash.shingle_sets(batch["text"]).to_arrow(),
        }

    with ScratchSpace(documents.sparkSession) as scratch:
        signatures = scratch.spool(
            map_texts(texts, compute_signatures, SIGNATURE_SCHEMA)
        )
        # Deduplicate by shingle set, keeping the smallest id, so exact duplicates need no pairwise comparison.
        comparable = signatures.where(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).withColumnRenamed("doc_id", "node")
        deduplicated = scratch.spool(
            top_k(comparable, ["set_digest"], ["node"], 1, "copy")
        )

        edges = star_edges(deduplicated, scratch)
        candidates = texts.toDF("node", "text").join(
            get_candidate_nodes(edges).hint("shuffle_hash"), "node", "semi"
        )
        shingles = scratch.spool(
            map_texts(candidates, extract_shingles, "node long, content array<long>")
        )
        roots = JaccardLinker(minhash.percent, scratch).groups(edges, shingles)

        roots_by_digest = deduplicated.select("set_digest", "node").join(
            roots, "node", "left"
        )
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id")
        )
        groups = signatures.join(roots_by_digest, "set_digest", "left").withColumn(
            "component_id", component_id
        )
        return spool(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: DocumentMinHash = DocumentMinHash()
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group. All columns are preserved."""
    duplicates = (
        near_duplicate_groups(documents, minhash).where("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicates.hint("shuffle_hash"),
        documents["doc_id"] == duplicates["doc_id"],
        "anti",
    )
