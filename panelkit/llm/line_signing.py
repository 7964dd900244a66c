"""Line MinHash signatures in NumPy, for clusters where saving CPU matters more than avoiding Python on executors."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.line_dedup import LineMinHash
from panelkit.llm.near_duplicates import band_keys, densify_signatures
from panelkit.llm.words import map_texts, ranges
from panelkit.operators.columns import aggregate

# The multipliers of MurmurHash3's 32-bit finalizer.
MIX_FIRST = np.uint32(0x85EBCA6B)
MIX_SECOND = np.uint32(0xC2B2AE35)
EMPTY_BIN_SENTINEL = np.iinfo(np.uint32).max


class ArrowLineMinHash(LineMinHash):
    """A `LineMinHash` with cheaper, vectorized signatures. No shingles are skipped, so `is_sparse` is always false."""

    def signatures(
        self,
        lines: DataFrame,
        extra_aggs: Mapping[str, str] | None = None,
        thorough: bool = False,
    ) -> DataFrame:
        texts = lines.selectExpr(
            "*", "octet_length(line) AS n_bytes"
        ).withColumnRenamed("line", "text")
        passthrough_schema = texts.drop("text").schema
        band_cols = self.bands

        def compute_signatures(batch: pa.RecordBatch) -> dict:
            keys = band_keys(
                densify_signatures(self._minima(batch["text"])), self.n_bands
            ).view(np.int64)
            return {name: batch[name] for name in passthrough_schema.names} | dict(
                zip(band_cols, keys.T, strict=True)
            )

        signatures_df = map_texts(
            texts,
            compute_signatures,
            ", ".join(
                [passthrough_schema.toDDL(), *(f"{band} long" for band in band_cols)]
            ),
        )
        aggs = {
            **(extra_aggs or {}),
            "is_sparse": "false",
            **{band: f"min({band})" for band in band_cols},
        }
        return aggregate(signatures_df, ["node", "n_bytes"], aggs).drop("n_bytes")

    def _minima(self, lines: pa.Array) -> np.ndarray:
        """Return each line's minimum hash per bin. Lines are concatenated, and shingles spanning two are masked out."""
        shingle_size = self.shingle_characters
        padded = [
            line.ljust(shingle_size, "\n")
            for line in lines.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        code_points = np.frombuffer(
            "".join([*padded, "\n" * shingle_size]).encode("utf-32-le"), np.uint32
        )

        hashes = np.zeros(lengths.sum(), np.uint32)
        for offset in range(shingle_size):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= MIX_FIRST
        hashes ^= hashes >> 15
        hashes *= MIX_SECOND
        bin_indices = (hashes >> 16) * np.uint32(self.n_bins) >> 16
        bin_indices += np.repeat(
            np.arange(0, len(lines) * self.n_bins, self.n_bins, dtype=np.uint32),
            lengths,
        )
        hashes >>= 1
        hashes[
            ranges(
                np.cumsum(lengths) - shingle_size + 1,
                np.full_like(lengths, shingle_size - 1),
            )
        ] = EMPTY_BIN_SENTINEL

        min_hashes = np.full((len(lines), self.n_bins), EMPTY_BIN_SENTINEL, np.uint32)
        np.minimum.at(min_hashes.ravel(), bin_indices, hashes)
        return min_hashes
