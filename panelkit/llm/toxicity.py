"""Toxicity scoring with weak supervision.

Labeling functions run over the whole corpus. A label model estimates their reliability from vote pattern counts and
converts each pattern into a probability. A sparse logistic regression on hashed words is trained on these soft labels,
so it generalises to words that no labeling function covers.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.label_model import LabelModel, sigmoid
from panelkit.llm.toxicity_voters import LexiconMiningConfig, LabelingFunctions
from panelkit.llm.training_sample import SampleLimits, balanced_sample, text_keys
from panelkit.llm.words import (
    LETTERS,
    RaggedArray,
    TokenizedTexts,
    chunks,
    hash_strings,
    map_texts,
)
from panelkit.operators.joins import broadcast_if_small
from panelkit.storage import ScratchSpace

N_FEATURES = 1 << 22
MAX_BROADCAST_LABELS = 500_000
VOTE_SCHEMA = "text_key long, n_bytes int, toxic int, ballot long"
SELECTION_PASSES, RELAXED_PASSES = 15, 8
RELAXED_PENALTY_FACTOR = 0.05
NEW_WORDS_PER_PASS = 200
SWEEPS = 5
BLANK_CHANCE = 0.1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. `sample` limits only the classifier's data; mining and the label model count all rows."""

    voters: LabelingFunctions = field(default_factory=LabelingFunctions)
    mining: LexiconMiningConfig = LexiconMiningConfig()
    sample: SampleLimits = SampleLimits(max_texts=20_000, max_bytes=32 << 20)
    l1_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model. Scoring uses only the linear classifier: the selected `features`, their `weights` and `bias`."""

    voters: LabelingFunctions
    label_model: LabelModel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(N_FEATURES)
        weights[self.features] = self.weights
        return sigmoid(_extract_features(texts).through(weights).sums() + self.bias)


def _extract_features(texts: pa.Array) -> RaggedArray:
    words = TokenizedTexts.split(texts).reduced_to(LETTERS)
    feature_indices = (
        hash_strings(words.vocabulary.to_numpy(zero_copy_only=False)) % N_FEATURES
    )
    return words.codes.through(feature_indices.astype(np.int32)).distinct()


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `text` of all documents and any available `labels` (`doc_id`, `toxic`).

    Labels may be sparse or absent. Values other than 0 and 1 are ignored, and conflicting labels resolve to toxic.
    """
    gold_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        gold_labels = broadcast_if_small(
            scratch.spool(gold_labels), MAX_BROADCAST_LABELS
        )
        texts = documents.select("doc_id", "text").join(gold_labels, "doc_id", "left")
        mined_lexicons = config.mining.mine(texts.where("toxic IS NOT NULL"))
        labeling_fns = replace(
            config.voters, lexicons={**config.voters.lexicons, **mined_lexicons}
        )

        def apply_labeling_fns(batch: pa.RecordBatch) -> dict:
            return {name: batch[name] for name in batch.column_names} | {
                "ballot": labeling_fns.ballots(batch["text"])
            }

        votes_df = scratch.spool(
            map_texts(
                texts.select("text", *text_keys(), "toxic"),
                apply_labeling_fns,
                VOTE_SCHEMA,
            )
        )
        label_model = _fit_label_model(votes_df, labeling_fns)

        @F.arrow_udf("double")
        def posterior(vote_masks: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(labeling_fns.votes(vote_masks.to_numpy()))
            )

        soft_labels = scratch.spool(
            votes_df.withColumn("chance", F.coalesce("toxic", posterior("ballot")))
        )
        labelled = soft_labels.withColumn("label", F.col("chance") >= 0.5)
        sample = balanced_sample(labelled, documents, config.sample, config.seed)
    return ToxicityModel(
        labeling_fns, label_model, *_fit_classifier(sample, config.l1_penalty)
    )


def _fit_label_model(
    votes_df: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    counts = votes_df.groupBy("ballot", "toxic").count().toArrow()
    counts = counts.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    votes = labeling_fns.votes(counts["ballot"].to_numpy())
    matches_lexicon = votes[:, : len(labeling_fns.lexicons)].any(axis=1)
    return LabelModel.fit(
        votes,
        counts["count"].to_numpy(),
        counts["toxic"].to_numpy().astype(float),
        matches_lexicon,
    )


def _fit_classifier(
    sample: pa.Table, penalty: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression on soft labels using the relaxed lasso.

    An L1 penalty selects features, largest absolute gradient first. They are then refitted with a much weaker penalty,
    because the shrinkage that excludes spurious words would also suppress rare insults.
    """
    rows = RaggedArray.concatenate(
        [
            _extract_features(texts[part])
            for texts in sample["text"].chunks
            for part in chunks(texts)
        ]
    )
    solver = _CoordinateDescentSolver(
        rows, sample["chance"].to_numpy(), np.zeros(len(rows))
    )
    for _ in range(SELECTION_PASSES):
        solver.admit_steepest(penalty)
        solver.descend(penalty)
    for _ in range(RELAXED_PASSES):
        solver.descend(penalty * RELAXED_PENALTY_FACTOR)
    features = np.array(list(solver.weights), int)
    weights = np.array(list(solver.weights.values()))
    return features, weights, solver.bias + _sampling_bias_correction(sample)


@dataclass
class _CoordinateDescentSolver:
    """Coordinate descent over a working set of `weights`. `margins` are the texts' log odds without the bias."""

    rows: RaggedArray
    targets: np.ndarray
    margins: np.ndarray
    weights: dict[int, float] = field(default_factory=dict)
    bias: float = 0.0

    def admit_steepest(self, penalty: float) -> None:
        self._settle_bias()
        errors = sigmoid(self.margins + self.bias) - self.targets
        abs_gradients = np.abs(
            np.bincount(self.rows.values, np.repeat(errors, self.rows.lengths))
        )
        candidates = np.flatnonzero(abs_gradients > penalty)
        top_features = candidates[
            np.argsort(-abs_gradients[candidates], kind="stable")
        ][:NEW_WORDS_PER_PASS]
        self.weights = dict.fromkeys(top_features.tolist(), 0.0) | self.weights

    def descend(self, penalty: float) -> None:
        """Take soft-thresholded Newton steps, one feature at a time, then drop features with zero weight."""
        active = self.rows.where(np.isin(self.rows.values, list(self.weights)))
        active_row_ids = active.owners
        rows_by_feature = {
            feature: active_row_ids[active.values == feature]
            for feature in self.weights
        }
        for _ in range(SWEEPS):
            for feature, row_ids in rows_by_feature.items():
                probs, weight = (
                    sigmoid(self.margins[row_ids] + self.bias),
                    self.weights[feature],
                )
                curvature = probs @ (1 - probs) + penalty / 10
                raw_weight = weight - (probs - self.targets[row_ids]).sum() / curvature
                step = np.clip(
                    np.sign(raw_weight) * max(abs(raw_weight) - penalty / curvature, 0)
                    - weight,
                    -1,
                    1,
                )
                self.margins[row_ids] += step
                self.weights[feature] += step
            self._settle_bias()
        self.weights = {
            feature: weight for feature, weight in self.weights.items() if weight
        }

    def _settle_bias(self) -> None:
        """Update the bias. An empty pseudo-example with a low target keeps it finite when a class is missing."""
        margins = np.append(self.margins, 0)
        targets = np.append(self.targets, BLANK_CHANCE)
        for _ in range(SWEEPS):
            probs = sigmoid(margins + self.bias)
            self.bias -= float(
                np.clip((probs - targets).sum() / (probs @ (1 - probs)), -1, 1)
            )


def _sampling_bias_correction(sample: pa.Table) -> float:
    """Return the bias offset that corrects for different class proportions in the sample and the corpus."""
    labels = sample["label"].to_numpy()
    class_sizes = sample["n_of_label"].to_numpy()
    if labels.all() or not labels.any():
        return 0.0
    return float(
        np.log(class_sizes[labels][0] / labels.sum())
        - np.log(class_sizes[~labels][0] / (~labels).sum())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (document-level toxicity probability) and `predicted` (1 if score >= 0.5) for each row.

    Scoring uses only `text`, in one pass without a shuffle. Null and empty texts are scored from the bias alone.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    scores = map_texts(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        predict,
        "doc_id long, score double",
    )
    return scores.withColumn("predicted", F.expr("int(score >= 0.5)"))
