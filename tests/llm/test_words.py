"""Test vectorized tokenization, shingles and subwords against Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.words import CHUNK_BYTES, LETTERS, TokenizedTexts, chunks

ALPHABET = "aAbÉé,\N{ROCKET}\N{NO-BREAK SPACE}\x00\x1c \t\n\x0b\x0c\r"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=30), max_size=6)


def _reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def _decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(tokenized.codes[i]).to_pylist()
        for i in range(len(tokenized.codes))
    ]


@given(TEXTS)
@settings(deadline=None)
def test_tokens_and_shingles_match_reference(texts):
    tokenized = TokenizedTexts.split(pa.array(texts, pa.string()))
    expected_tokens = [_reference_tokenize(text) for text in texts]
    assert _decode_words(tokenized) == expected_tokens

    ngrams = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in expected_tokens
    ]
    shingles = tokenized.shingles(3)
    pairs = set(
        zip(
            (ngram for row in ngrams for ngram in row),
            shingles.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert shingles.distinct().lengths.tolist() == [len(set(row)) for row in ngrams]


def test_normalization_folds_case_and_drops_punctuation():
    tokenized = TokenizedTexts.split(
        pa.array(["ÉTÉ, | l'été 42", None, "--"])
    ).reduced_to(LETTERS)
    assert _decode_words(tokenized) == [["été", "lété"], [], []]


def test_subwords_do_not_cross_word_boundaries():
    subwords = TokenizedTexts.split(pa.array(["ab éab"])).subwords(3, 1 << 30)
    assert subwords.lengths.tolist() == [4 + 3 + 2, 5 + 4 + 3]
    assert len(np.intersect1d(subwords[0], subwords[1])) == len(
        ["<", "a", "b", ">", "ab", "b>", "ab>"]
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a", None, "b" * (2 * CHUNK_BYTES), "c" * CHUNK_BYTES, ""])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    assert chunks(texts[:0]) == []
