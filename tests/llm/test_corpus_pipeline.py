"""Test the corpus pipeline on synthetic text, running each stage on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from panelkit.operators.columns import create_small_df
from panelkit.storage import spool
from tests.llm.made_up import SYLLABLES, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def benchmark_item(spark, tmp_path) -> str:
    item = random_text(random.Random(22), 20)
    create_small_df(spark, [(0, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return item


def test_each_stage_removes_only_expected_documents(spark, tmp_path, benchmark_item):
    rng = random.Random(23)
    languages = rng.choices(list(SYLLABLES), k=90)
    clean_rows = [
        (i, random_text(rng, 80, lang), lang, rng.choice(["a", "b", None]), None)
        for i, lang in enumerate(languages)
    ]
    clean_rows += [(90, random_text(rng, 30_000), None, "a", None), clean_rows[5]]
    dirty_texts = {
        100: None,
        101: "1234 !!",
        102: clean_rows[0][1],
        103: clean_rows[1][1].replace(" ", "\t"),
        104: f"{random_text(rng, 200)} {benchmark_item}",
        105: f"{clean_rows[2][1]}\nkaro mitu senba",
    }
    rows = [
        *clean_rows,
        *((doc_id, text, None, "b", None) for doc_id, text in dirty_texts.items()),
    ]
    df = create_small_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS kept", "'x' AS score", "'x' AS copies"
    )
    input_dtypes, removed_ids = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, df = df, spool(stage(spark, df, str(tmp_path)))
        assert df.dtypes == input_dtypes
        removed_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(df.select("doc_id"))
            .collect()
        }
    assert removed_ids == {
        "language_id": {100, 101},
        "line_dedup": {102},
        "near_dedup": {103},
        "decontamination": {104},
    }
    assert df.where("doc_id = 105").select("text", "n_chars").first() == (
        "karo mitu senba",
        15,
    )

    mixed_df = corpus_pipeline.mix_sources(spark, df, str(tmp_path))
    assert mixed_df.dtypes == [*input_dtypes, ("epoch", "int")] and {
        row.epoch for row in mixed_df.collect()
    } == {1, 2}


def test_handles_empty_corpus(spark, tmp_path, benchmark_item):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
