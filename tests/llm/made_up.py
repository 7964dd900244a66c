"""Text generators and brute-force reference implementations for tests. All languages and words are synthetic."""

import random
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.columns import create_small_df

SYLLABLES = {
    "ka": "ka ro mi tu sen ba lo ni ek".split(),
    "zh": "zhu vy pré st oï gra ni wex qua".split(),
    "um": "um öl dach fi ro sch ang bü te".split(),
}


def words(rng: random.Random, n_words: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    return " ".join(words(rng, n_words, language))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits), strict=True
    ):
        tokens[position] = word
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: Sequence[str] = ()
) -> DataFrame:
    """Build a three-partition documents DataFrame, adding `clashing` columns to test internal name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in clashing))


def brute_force_components(sets: Mapping[Hashable, set], threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component by all-pairs Jaccard. Empty sets never match."""
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((roots[left], roots[right]))
            if low != high:
                roots = {
                    key: low if root == high else root for key, root in roots.items()
                }
    return roots
