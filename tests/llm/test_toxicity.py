"""Test the label model on simulated votes and the classifier on held-out data. All toxic examples are synthetic."""

import random

import numpy as np
import pytest

from panelkit.llm import jobs
from panelkit.llm.label_model import LabelModel
from panelkit.llm.toxicity import score_toxicity, train_toxicity_model
from panelkit.llm.toxicity_voters import LexiconMiningConfig
from panelkit.operators.columns import create_small_df
from tests.llm.made_up import make_documents_df, random_text
from tests.support import pairwise_auc, get_test_data_dir

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(14)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.03, 0.1, 0.3, 0.2], [0.7, 0.6, 0.5, 0.8, 0.3, 0.5]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns[:, :4].mean(axis=1)
    )

    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.07
    )
    assert (model.parents[6] == 5 or model.parents[5] == 6) and model.correlations[
        5, 6
    ] > 0.9
    assert abs(model.correlations[0, 1]) < 0.1
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes.sum(axis=1) > 3) == y_true) + 0.02
    )


def test_lexicon_mining_ignores_duplicate_texts(spark):
    rng = random.Random(15)
    rows = [
        (f"{random_text(rng, 3)} Blorg! {random_text(rng, 3)}", 1) for _ in range(12)
    ] + [("innocent bystander words", 1)] * 50
    assert LexiconMiningConfig().mine(
        create_small_df(spark, rows, "text string, toxic int")
    ) == {"mined_0": ["blorg"]}


def test_classifier_learns_seed_mined_and_out_of_lexicon_words(spark):
    rng = random.Random(16)
    toxic_terms = (
        [rng.sample(["idiot", "pathetic", "scum"], 2) for _ in range(60)]
        + [["gruk"]] * 4
        + [["blorg"]] * 40
    )
    rows = [
        (i, " ".join([random_text(rng, 20), *terms, random_text(rng, 20)]))
        for i, terms in enumerate(toxic_terms + [[]] * 500)
    ]
    labels = (
        [(i, 1) for i in range(60, 90)]
        + [(i, 0) for i in range(200, 300)]
        + [(60, 0), (300, None), (None, 1)]
    )
    train_df = make_documents_df(
        spark, [*rows, rows[0], (1_000, None)], clashing=["toxic", "ballot"]
    )
    model = train_toxicity_model(train_df, create_small_df(spark, labels, LABEL_SCHEMA))
    assert [
        words for name, words in model.voters.lexicons.items() if "mined" in name
    ] == [["blorg"]]

    toxic_texts = [
        "You pathetic IDIOT, scum.",
        "such a gruk",
        f"{random_text(rng, 300_000)} blorg",
    ]
    clean_texts = [None, "", random_text(rng, 40), random_text(rng, 5_000)]
    scores = score_toxicity(
        make_documents_df(
            spark, enumerate(toxic_texts + clean_texts), clashing=["score"]
        ),
        model,
    ).collect()
    assert [row.predicted for row in sorted(scores)] == [1, 1, 1, 0, 0, 0, 0]


def test_empty_tables(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    assert (
        score_toxicity(make_documents_df(spark, [(1, "text")]), model).first().predicted
        == 0
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = scores_df.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        pairwise_auc(eval_pdf["score"], eval_pdf["toxic"]) > 0.95
        and (eval_pdf["predicted"] == eval_pdf["toxic"]).mean() > 0.97
    )
