"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from panelkit.llm import jobs, jobs_sql
from panelkit.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    index_benchmark,
)
from panelkit.operators.columns import create_small_df
from tests.llm.made_up import make_documents_df, replace_random_words, random_text
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def _shingles(text: str | None) -> set:
    tokens = re.sub(r"[^\w\s]", "", (text or "").lower()).split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


@pytest.mark.parametrize("block_bytes", [1 << 20, 6_000])
def test_detects_exact_edited_fragmented_and_reformatted_items(spark, block_bytes):
    rng = random.Random(13)
    items = [
        random_text(rng, n_words) for n_words in (3, 5, 6, 14, 14, 30, 60, 300, 1_000)
    ]
    items += [items[3], "", None]
    texts = [
        None,
        "",
        items[0],
        f"{random_text(rng, 200_000)} {items[1]}",
        items[4].upper().replace(" ", "!! | "),
    ]
    for item in items[:9]:
        fragmented = f" {random_text(rng, 500)} ".join(
            re.findall(r"(?:\S+ ?){1,12}", item)
        )
        variants = [
            item,
            fragmented,
            item[: len(item) * 3 // 5],
            replace_random_words(rng, item, 1 + item.count(" ") // 8),
        ]
        texts += [
            f"{random_text(rng, rng.randint(0, 900))} {variant}, {random_text(rng, 40)}"
            for variant in variants
        ]
    rows = [*enumerate(texts), (4, texts[4])]

    expected = []
    for doc_id, doc_shingles in ((doc_id, _shingles(text)) for doc_id, text in rows):
        for item_id, item_shingles in enumerate(map(_shingles, items)):
            if item_shingles and 2 * len(item_shingles & doc_shingles) >= len(
                item_shingles
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles),
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )

    df = make_documents_df(spark, rows, clashing=["item_id", "containment"])
    indexes = list(
        index_benchmark(
            create_small_df(spark, [*enumerate(items)] * 2, ITEM_SCHEMA),
            block_bytes=block_bytes,
        )
    )
    assert_same_rows(find_leaks(df, indexes), expected)
    clean_rows = {(doc_id, "extra") for doc_id, _ in rows} - {
        (leak[0], "extra") for leak in expected
    }
    assert_same_rows(
        drop_contaminated(df, indexes).select("doc_id", "item_id"), clean_rows
    )
    assert 10 < len(clean_rows) < len(rows) - 10


def test_handles_empty_benchmark_or_corpus(spark):
    single_row_df = make_documents_df(spark, [(1, "a b c d e")])
    empty_df = make_documents_df(spark, [])
    leaks_df = find_leaks(
        single_row_df, index_benchmark(empty_df.toDF("item_id", "text"))
    )
    assert collect_rows(contamination_report(single_row_df, leaks_df)) == [
        (1, False, [], 0.0)
    ]
    assert find_leaks(
        empty_df, index_benchmark(single_row_df.toDF("item_id", "text"))
    ).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        jobs.benchmark_leaks(spark, sample_dir), jobs_sql.BENCHMARK_LEAKS, sample_dir
    )
