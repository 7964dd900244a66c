"""Tokenize batches of text into words, shingles and subwords, stored as flat NumPy arrays."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
SUBWORD_BLOCK = 4_096
LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Sequence]], schema: str
) -> DataFrame:
    """Apply `func`, which returns named columns, to chunks of about `CHUNK_BYTES` of `text`. Texts are never split."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def filter_texts(df: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Filter rows by a vectorized predicate on `text`, chunked as in `map_texts`. No other column leaves the JVM."""

    @F.arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0, bool), *(keep(texts[chunk]) for chunk in chunks(texts))]
            )
        )

    return df.where(passes_filter("text"))


def chunks(texts: pa.Array) -> list[slice]:
    """Return row slices that split `texts` into chunks of about `CHUNK_BYTES`."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64, len(strings)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row n is `values[bounds[n]:bounds[n + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def concatenate(cls, parts: Sequence[Self]) -> Self:
        empty = np.empty(0, np.int32)
        values = np.concatenate([empty, *(part.values for part in parts)])
        return cls.of_lengths(
            values, np.concatenate([empty, *(part.lengths for part in parts)])
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> Self:
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return self.of_lengths(
            self.values[ranges(self.bounds[indices], lengths)], lengths
        )

    def where(self, keep: np.ndarray) -> Self:
        indices = np.flatnonzero(keep)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def through(self, lookup: np.ndarray) -> Self:
        """Replace each value with `lookup[value]`."""
        return type(self)(lookup.take(self.values, axis=0), self.bounds)

    def distinct(self) -> Self:
        """Sort and deduplicate the values in each row."""
        sorted_rows = type(self)(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self) -> np.ndarray:
        """Sum the scalars or vectors in each row. Empty rows sum to zero."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as rows of indices into a shared vocabulary, so each distinct word is processed once per batch."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )
        return cls._without_empty_word(encoded.dictionary, codes)

    def reduced_to(self, char_class: str) -> Self:
        """Apply Unicode lowercasing, remove characters outside the regex class and drop words that become empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), f"[^{char_class}]+", ""
        )
        encoded = normalized.dictionary_encode()
        return self._without_empty_word(
            encoded.dictionary, self.codes.through(encoded.indices.to_numpy())
        )

    @classmethod
    def _without_empty_word(cls, vocabulary: pa.Array, codes: RaggedArray) -> Self:
        return cls(
            vocabulary, codes.where(codes.values != vocabulary.index("").as_py())
        )

    def hashes(self) -> RaggedArray:
        """Return each text's words as 64-bit hashes."""
        return self.codes.through(
            hash_strings(self.vocabulary.to_numpy(zero_copy_only=False))
        )

    def shingles(self, width: int) -> RaggedArray:
        """Return 64-bit hashes of each text's `width`-word shingles, in order. A shorter non-empty text yields one."""
        word_hashes = self.hashes()
        starts = word_hashes.bounds[:-1] + width * np.arange(len(word_hashes))
        padded = np.zeros(
            len(word_hashes.values) + width * (len(word_hashes) + 1), np.uint64
        )
        padded[ranges(starts, word_hashes.lengths)] = word_hashes.values
        shingle_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingle_hashes *= GOLDEN
            shingle_hashes += padded[offset : offset + len(shingle_hashes)]
        counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
        return RaggedArray.of_lengths(
            mix64(shingle_hashes[ranges(starts, counts)]), counts
        )

    def subwords(self, max_n: int, n_buckets: int) -> RaggedArray:
        """For each vocabulary word, return the hash buckets of the character n-grams of `<word>`, n = 1 to `max_n`."""
        starts = range(0, len(self.vocabulary), SUBWORD_BLOCK)
        blocks = (self.vocabulary.slice(start, SUBWORD_BLOCK) for start in starts)
        return RaggedArray.concatenate(
            [self._subwords_of(block, max_n, n_buckets) for block in blocks]
        )

    @staticmethod
    def _subwords_of(words: pa.Array, max_n: int, n_buckets: int) -> RaggedArray:
        delimited = "".join(
            f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(
            (delimited + " " * max_n).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        remaining_chars = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(delimited))
        ).astype(np.int32)
        ngram_hashes = np.zeros(len(delimited), np.uint64)
        buckets = np.empty((len(delimited), max_n), np.int32)
        for offset in range(max_n):
            ngram_hashes += code_points[offset : offset + len(delimited)]
            ngram_hashes = mix64(ngram_hashes)
            buckets[:, offset] = ngram_hashes % np.uint64(n_buckets)
        counts = sum(np.maximum(lengths - offset, 0) for offset in range(max_n))
        return RaggedArray.of_lengths(
            buckets[remaining_chars[:, None] > np.arange(max_n)], counts
        )
