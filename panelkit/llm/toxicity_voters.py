"""Cheap, noisy labeling functions for toxicity: built-in lexicons, regexes and lexicons mined from labelled texts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import GOLDEN, LETTERS, TokenizedTexts, map_texts, mix64

# Common abusive words, by category and language.
LEXICONS = {
    "name_calling": "clown cretin dimwit fool idiot idiots imbecile jerk loser losers moron morons".split(),
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid useless vile worthless".split(),
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit fuck fucking shit".split(),
    "french": "abruti connard connasse crétin débile imbécile ordure salaud".split(),
    "german": "abschaum arschloch depp dummkopf trottel versager vollidiot".split(),
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil pendejo".split(),
}
# RE2 patterns for hostile phrasing and tone.
PATTERNS = {
    "threat": r"(?i)\b(i will|i'll|gonna|going to) (kill|hurt|beat|destroy) you\b|\bkill yourself\b|\bdrop dead\b",
    "dismissal": r"(?i)\b(shut up|get lost|go to hell|nobody (likes|wants|asked) you|i hate you)\b",
    "accusation": r"(?i)\byou('re| are) (such an?|nothing but|a complete|a total|an absolute)\b",
    "masked_word": r"(?i)\b(f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot|st[*0]pid)",
    "shouting": r"([A-Z]{3,}[^A-Za-z]+){4}",
    "exclamations": r"[!?]{3}",
}
WORD_COUNT_SCHEMA = "word string, n_toxic long, n_clean long, contexts long"
MAX_LABELING_FUNCTIONS = 24


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicon and regex rules. Lexicons fire on any listed word, ignoring case and punctuation; regexes on a match."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELING_FUNCTIONS} voters are allowed, which bounds the distinct ballots"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return one vote bitmask per text, with a bit set for each labeling function that fires."""
        words = TokenizedTexts.split(texts).reduced_to(LETTERS)
        vocab_masks = np.zeros(len(words.vocabulary), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            vocab_masks[
                np.asarray(pc.is_in(words.vocabulary, pa.array(lexicon, pa.string())))
            ] |= (1 << bit)
        vote_masks = np.zeros(len(texts), np.int64)
        token_masks = words.codes.through(vocab_masks)
        matches = token_masks.where(token_masks.values)
        np.bitwise_or.at(vote_masks, matches.owners, matches.values)
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            vote_masks[
                np.asarray(pc.match_substring_regex(texts.fill_null(""), pattern))
            ] |= (1 << bit)
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix, with columns in the order of `names`."""
        return (vote_masks[:, None] >> np.arange(len(self.names))) & 1 == 1


@dataclass(frozen=True)
class LexiconMiningConfig:
    """Mining settings. A word must reach `min_precision` on labelled texts and occur in `min_contexts` toxic contexts.

    Counting distinct contexts (neighbouring words) stops a heavily duplicated toxic text from qualifying all its words.
    """

    n_lexicons: int = 8
    max_words: int = 4_096
    min_contexts: int = 5
    min_precision: float = 0.8

    def mine(self, labelled: DataFrame) -> dict[str, list[str]]:
        """Count words over all rows of `text` and `toxic`, and assign the top words to lexicons round-robin."""
        counts = map_texts(
            labelled.select("text", "toxic"), _count_words, WORD_COUNT_SCHEMA
        ).groupBy("word")
        stats = counts.agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n_clean").alias("n_clean"),
            F.bit_count(F.bit_or("contexts")).alias("n_contexts"),
        )
        is_eligible = f"n_contexts >= {self.min_contexts} AND n_toxic >= {self.min_precision} * (n_toxic + n_clean)"
        ranked = (
            stats.where(is_eligible)
            .orderBy(F.desc("n_contexts"), F.desc("n_toxic"), "word")
            .limit(self.max_words)
        )
        top_words = [row.word for row in ranked.collect()]
        return {
            f"mined_{i}": top_words[i :: self.n_lexicons]
            for i in range(min(self.n_lexicons, len(top_words)))
        }


def _count_words(batch: pa.RecordBatch) -> dict:
    """Return each word's toxic and clean document counts, and a 64-bit sketch of its contexts in toxic documents."""
    words = TokenizedTexts.split(batch["text"]).reduced_to(LETTERS)
    is_toxic = np.asarray(batch["toxic"]) == 1
    n_words = len(words.vocabulary)
    distinct_codes = words.codes.distinct()
    n_toxic = np.bincount(
        distinct_codes.values[is_toxic[distinct_codes.owners]], minlength=n_words
    )

    toxic_indices = np.flatnonzero(is_toxic)
    hashes = words.hashes().take(toxic_indices)
    before, after = (
        np.roll(hashes.values, lag) * (np.roll(hashes.owners, lag) == hashes.owners)
        for lag in (1, -1)
    )
    contexts = np.zeros(n_words, np.uint64)
    np.bitwise_or.at(
        contexts,
        words.codes.take(toxic_indices).values,
        1 << (mix64(before * GOLDEN + after) >> 58),
    )
    return {
        "word": words.vocabulary,
        "n_toxic": n_toxic,
        "n_clean": np.bincount(distinct_codes.values, minlength=n_words) - n_toxic,
        "contexts": contexts.view(np.int64),
    }
