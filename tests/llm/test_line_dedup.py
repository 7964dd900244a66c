"""Test line deduplication against a brute-force comparison of all line pairs."""

import random

import pytest

from panelkit.llm.line_dedup import LineMinHash, dedup_lines, drop_repeated_lines
from panelkit.llm.line_signing import ArrowLineMinHash
from panelkit.operators.columns import create_small_df
from tests.llm.made_up import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows

parametrize_minhash = pytest.mark.parametrize(
    "minhash", [LineMinHash(), ArrowLineMinHash()], ids=["sql", "arrow"]
)


def _shingles(line: str) -> set[str]:
    return (
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        if line.strip()
        else set()
    )


def _brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate(text.split("\n"))
    }
    roots = brute_force_components(
        {key: _shingles(line.strip(" ")) for key, line in lines.items()}, 80
    )
    deduped_lines = {
        doc_id: [
            lines[key]
            for key, root in roots.items()
            if key == root and key[0] == doc_id
        ]
        for doc_id in texts
    }
    return [
        (
            doc_id,
            "\n".join(deduped_lines[doc_id]),
            text.count("\n") + 1 - len(deduped_lines[doc_id]),
        )
        for doc_id, text in texts.items()
    ]


@parametrize_minhash
def test_deduplicates_identical_similar_repetitive_and_long_lines(spark, minhash):
    rng = random.Random(5)
    footer = random_text(rng, 8)
    notice = random_text(rng, 70, "zh")
    long_line = random_text(rng, 20_000)
    phrase = random_text(rng, 9) + " "
    texts = [
        f"{random_text(rng, 30)}\n{replace_random_words(rng, notice, 1)}\n\n{footer}"
        for _ in range(60)
    ]
    texts += [
        "",
        "\n \n",
        "a\nb\na\n b ",
        f"{footer}!",
        replace_random_words(rng, notice, 25),
        phrase * 2,
        phrase * 300,
    ]
    texts += [long_line, f"{replace_random_words(rng, long_line, 50)}\nlast"]
    texts += [
        "\n".join(map(str, numbers)) for numbers in (range(0, 400, 2), range(0, 400, 3))
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    expected = _brute_force_dedup(texts_by_id)
    assert sum(n_removed for _, _, n_removed in expected) == 59 + 60 + 2 + 1 + 1 + 67

    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:2],
        (2**41, None),
        (None, footer),
    ]
    result_df = dedup_lines(
        make_documents_df(spark, rows, clashing=["line", "lines", "kept", "node"]),
        minhash,
    )
    assert_same_rows(
        result_df, [*expected, *expected[:2], (2**41, None, 0), (None, footer, 0)]
    )


@parametrize_minhash
def test_lsh_recall_is_high_just_above_threshold(spark, minhash):
    rng, lines = random.Random(6), []
    while len(lines) < 1_000:
        line = random_text(rng, rng.choice([20, 40, 160]))
        near_dup = replace_random_words(rng, line, 1 + len(line) // 150)
        if (
            0.8
            <= len(_shingles(line) & _shingles(near_dup))
            / len(_shingles(line) | _shingles(near_dup))
            <= 0.85
        ):
            lines += [line, near_dup]
    signatures_df = minhash.signatures(
        create_small_df(spark, enumerate(lines), "node long, line string")
    )
    buckets = {
        row.node: {row[band] for band in minhash.bands}
        for row in signatures_df.collect()
    }
    assert sum(bool(buckets[i] & buckets[i + 1]) for i in range(0, 1_000, 2)) >= 485
    assert not any(buckets[i] & buckets[i + 2] for i in range(998))


def test_drops_emptied_documents_and_preserves_columns_without_broadcast(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr("panelkit.llm.line_dedup.MAX_BROADCAST_NUMBERS", -1)
    rows = [
        (1, "header\nbody"),
        (2, "header\n\nbody"),
        (3, "header\nown"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, rows, clashing=["kept", "others"])
    )
    assert_same_rows(
        deduped_df,
        [(*row, "extra", "extra") for row in [rows[0], (3, "own"), *rows[3:]]],
    )
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_removes_contiguous_blocks_of_duplicate_lines(spark):
    def make_numbered_lines(start: int, stop: int) -> str:
        return "\n".join(map(str, range(start, stop)))

    texts = [
        make_numbered_lines(100, 300),
        make_numbered_lines(200, 400),
        make_numbered_lines(36, 200),
        make_numbered_lines(50, 350),
    ]
    expected = [
        (0, texts[0], 0),
        (1, make_numbered_lines(300, 400), 100),
        (2, make_numbered_lines(36, 100), 100),
        (3, "", 300),
    ]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, list(enumerate(texts)))), expected
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
