"""Test language identification: held-out accuracy, calibration and rejection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import jobs
from panelkit.llm.language import (
    LanguageTrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from panelkit.llm.training_sample import SampleLimits, balanced_sample, text_keys
from panelkit.operators.columns import create_small_df
from tests.llm.made_up import SYLLABLES, make_documents_df, random_text
from tests.support import collect_rows

FAST_TRAINING = LanguageTrainingConfig(steps=200)
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (random_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [(None, "ka"), ("123", "digits"), ("unlabelled", None), *[rows[0]] * 60]
    return train_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA), FAST_TRAINING
    )


def test_single_word_scores_are_calibrated(model):
    rng = random.Random(8)
    languages = rng.choices(list(SYLLABLES), k=2_000)
    predictions, scores = model.predict(
        pa.array([random_text(rng, 1, language) for language in languages])
    )
    assert np.mean(predictions == languages) > 0.95
    assert scores.mean() == pytest.approx(np.mean(predictions == languages), abs=0.02)


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    rng = random.Random(9)
    mixed_language_text = (
        f"{random_text(rng, 5_000, 'ka')} {random_text(rng, 300_000, 'um')}"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 \N{COMBINING TILDE}"),
        (3, "это совсем другой язык"),
    ]
    rows += [
        (4, mixed_language_text),
        *[(5, random_text(rng, 9, "zh").upper())] * 2,
        (None, random_text(rng, 9)),
    ]
    df = make_documents_df(spark, rows, clashing=["score", "rejected"])
    results = {row.doc_id: row for row in identify_languages(df, model).collect()}

    assert {results[key][1:] for key in (0, 1, 2)} == {("und", 0.0, True)}
    assert results[3].rejected and results[3].lang_pred in SYLLABLES
    assert [
        (results[key].lang_pred, results[key].rejected) for key in (4, 5, None)
    ] == [("um", 0), ("zh", 0), ("ka", 0)]
    identified_df = drop_unidentified(df, model)
    assert identified_df.columns == df.columns and sorted(
        row.doc_id or 0 for row in identified_df.collect()
    ) == [0, 4, 5, 5]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("karo", "ka")], ("ka", 1.0, False))],
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA), FAST_TRAINING
    )
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), model)
    ) == [(1, *expected)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "lpad(string(id), 10, 'x') AS text", "if(id < 20, 'rare', 'common') AS label"
    )
    sample, repartitioned_sample = (
        balanced_sample(
            input_df.select(*text_keys(), "label"),
            input_df,
            SampleLimits(500, 1_000),
            seed=0,
        )
        for input_df in (df, df.repartition(5))
    )
    assert (
        sample == repartitioned_sample
        and len(sample) == 100
        and sample["label"].to_pylist().count("rare") == 20
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir)
    results = predictions.join(
        jobs.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    held_out = results[results["held_out"]]
    assert (
        0.2 < len(held_out) / len(results) < 0.3
        and results["score"].between(0, 1).all()
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98 and results[
        "rejected"
    ].mean() < 0.01
