"""Exact semi and anti joins that avoid shuffling wide rows, even with too many keys to broadcast.

A Bloom filter of the keys is broadcast instead. Its few false positives are identified by joining only the key
columns, and are then broadcast as well.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.sql import quoted
from panelkit.operators.columns import aggregate, with_sql_columns, select_columns
from panelkit.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
)
from panelkit.storage import spool

# Each key sets its bits in a single 64-bit word. Exceeding the filter's capacity only raises the false positive rate.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6
MAX_WORDS = 1_000_000


def _with_bloom_bits(
    df: DataFrame, key_types: Mapping[str, str], n_words: int
) -> DataFrame:
    """Add each key's word index (`_word`) and bitmask (`_bits`). Keys are cast first because hashes depend on type."""
    key = ", ".join(
        f"try_cast({quoted(name)} AS {dtype})" for name, dtype in key_types.items()
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    word_index = f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {n_words})"
    is_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_types)
    hashed = with_sql_columns(
        df, {"_hash": f"if({is_not_null}, xxhash64({key}), NULL)"}
    )
    return with_sql_columns(hashed, {"_word": word_index, "_bits": bitmask})


@dataclass(frozen=True)
class KeyFilter:
    """A set of `keys` and the `words` of its Bloom filter. As in a join, keys containing a null never match.

    The keys and the key columns of the DataFrame to filter are scanned more than once, so they should be materialized.
    """

    keys: DataFrame
    words: DataFrame
    n_words: int

    @classmethod
    def fit(cls, keys: DataFrame) -> Self:
        n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        words = aggregate(
            _with_bloom_bits(keys, dict(keys.dtypes), n_words),
            ["_word"],
            {"_set_bits": "bit_or(_bits)"},
        )
        return cls(keys, spool(words), n_words)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, including false positives."""
        return select_columns(self._probed(df).where("_passes"), df.columns)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys` (semi join)."""
        matched = self.candidates(df).join(
            self._false_positives(df), self.keys.columns, "left_anti"
        )
        return select_columns(matched, df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in `keys` (anti join)."""
        flagged = self._probed(df).join(
            self._false_positives(df), self.keys.columns, "left"
        )
        return select_columns(flagged.where("NOT _passes OR _is_false"), df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        probed = _with_bloom_bits(df, dict(self.keys.dtypes), self.n_words).join(
            F.broadcast(self.words), "_word", "left"
        )
        return probed.selectExpr(
            *map(quoted, df.columns),
            "coalesce((_set_bits & _bits) = _bits, false) AS _passes",
        )

    def _false_positives(self, df: DataFrame) -> DataFrame:
        candidate_keys = self.candidates(
            select_columns(df, self.keys.columns)
        ).distinct()
        false_positives = candidate_keys.join(self.keys, self.keys.columns, "left_anti")
        return broadcast_if_small(
            spool(false_positives.withColumn("_is_false", F.lit(True)))
        )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of `keys`, using a broadcast join if `keys` is small and a `KeyFilter` otherwise."""
    if has_at_most_rows(keys, MAX_BROADCAST_ROWS):
        return select_columns(
            df.join(F.broadcast(keys), keys.columns, "left_anti"), df.columns
        )
    return KeyFilter.fit(keys).others(df)
