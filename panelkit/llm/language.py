"""Language identification from averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams and classified by a linear
softmax layer. Both layers are trained jointly by stochastic gradient descent. The softmax temperature is then
calibrated on held-out texts, so that scores are probabilities and low-confidence predictions can be rejected.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.training_sample import SampleLimits, balanced_sample, text_keys
from panelkit.llm.words import (
    LETTERS,
    RaggedArray,
    TokenizedTexts,
    filter_texts,
    map_texts,
    ranges,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"
CALIBRATION_STRIDE = 5
CALIBRATION_SPANS = 8_000
MAX_SPAN_WORDS = 64
MIN_SCORE = 0.65


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. `sample` limits only the labelled training data; prediction uses every word."""

    sample: SampleLimits = SampleLimits(max_texts=4_000, max_bytes=8 << 20)
    longest_subword: int = 5
    n_buckets: int = 1 << 19
    dimensions: int = 16
    steps: int = 1_200
    batch_spans: int = 48
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Logits for a text of n words are scaled by `sharpness * n / (n + half_trust_words)`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    longest_subword: int
    sharpness: float = 1.0
    half_trust_words: float = 0.0

    def logits(self, tokens: TokenizedTexts) -> np.ndarray:
        subwords = tokens.subwords(self.longest_subword, len(self.embeddings))
        embedding_sums = [
            tokens.codes.through(subwords.through(dimension).sums()).sums()
            for dimension in self.embeddings.T
        ]
        subword_counts = tokens.codes.through(subwords.lengths).sums()
        return (
            np.stack(embedding_sums, axis=1) / np.maximum(subword_counts, 1)[:, None]
        ) @ self.output

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability.

        The result is `und` with probability 0 if the text has no letters or the model has no languages.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        tokens = TokenizedTexts.split(texts).reduced_to(LETTERS)
        probs = _temperature_scaled_softmax(
            self.logits(tokens),
            tokens.codes.lengths,
            self.sharpness,
            self.half_trust_words,
        )
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        return predictions, has_letter * probs.max(axis=1)


def train_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns, ignoring rows with no language or no letters."""
    keys = labelled_df.where(F.col("text").rlike(r"\p{L}")).select(
        *text_keys(), F.col("lang").alias("label")
    )
    sample = balanced_sample(keys, labelled_df, config.sample, config.seed)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    tokens = TokenizedTexts.split(sample["text"].combine_chunks()).reduced_to(LETTERS)
    # Arrow would otherwise retain the buffers from this one-off tokenization until the application exits.
    pa.default_memory_pool().release_unused()
    rng = np.random.default_rng(config.seed)

    # Zero-initialize the embeddings so that subwords unseen in training favour no language.
    embeddings = np.zeros((config.n_buckets, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, len(languages))).astype(
        np.float32
    )
    if not len(languages):
        return LanguageModel([], embeddings[:1], output_weights, config.longest_subword)

    is_held_out = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        is_held_out[
            np.flatnonzero(labels == language)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    _run_sgd(
        embeddings,
        output_weights,
        tokens,
        labels,
        np.flatnonzero(~is_held_out),
        config,
        rng,
    )

    # With fewer languages than dimensions, QR reduces the embeddings to one dimension per language with the same logits.
    basis, output_weights = np.linalg.qr(output_weights)
    model_args = (
        languages.tolist(),
        np.asfortranarray(embeddings @ basis),
        output_weights,
        config.longest_subword,
    )
    if not is_held_out.any():
        return LanguageModel(*model_args)
    calibration_indices = rng.choice(np.flatnonzero(is_held_out), CALIBRATION_SPANS)
    spans = _sample_spans(tokens.codes, calibration_indices, rng)
    logits = LanguageModel(*model_args).logits(TokenizedTexts(tokens.vocabulary, spans))
    return LanguageModel(
        *model_args, *_calibrate(logits, spans.lengths, labels[calibration_indices])
    )


def _run_sgd(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    tokens: TokenizedTexts,
    labels: np.ndarray,
    train_indices: np.ndarray,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update both layers in place to minimize cross-entropy on random spans, with linear learning rate decay."""
    subwords = tokens.subwords(config.longest_subword, config.n_buckets)
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False, dtype=np.float32
    ):
        batch = rng.choice(train_indices, config.batch_spans)
        spans = _sample_spans(tokens.codes, batch, rng)
        features = subwords.take(spans.values)
        active_buckets, column_indices = np.unique(features.values, return_inverse=True)
        frequencies = np.zeros((len(batch), len(active_buckets)), np.float32)
        np.add.at(
            frequencies, (spans.owners[features.owners], column_indices), np.float32(1)
        )
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        hidden = frequencies @ embeddings[active_buckets]
        logit_grads = _softmax(hidden @ output_weights)
        logit_grads[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[active_buckets] -= learning_rate * (
            frequencies.T @ (logit_grads @ output_weights.T)
        )
        output_weights -= learning_rate * (hidden.T @ logit_grads) / len(batch)


def _sample_spans(
    token_ids: RaggedArray, text_indices: np.ndarray, rng: np.random.Generator
) -> RaggedArray:
    """Sample a random span of words from each text. Lengths are log-uniform because short spans are the hard cases."""
    text_lengths = token_ids.lengths[text_indices]
    span_lengths = np.minimum(
        (MAX_SPAN_WORDS ** rng.random(len(text_indices))).astype(np.int64), text_lengths
    )
    starts = token_ids.bounds[text_indices] + rng.integers(
        text_lengths - span_lengths + 1
    )
    return RaggedArray.of_lengths(
        token_ids.values[ranges(starts, span_lengths)], span_lengths
    )


def _calibrate(
    logits: np.ndarray, n_words: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Grid-search for the `sharpness` and `half_trust_words` that minimize log loss.

    Label smoothing keeps the optimum finite when every prediction is correct.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets
            * np.log(_temperature_scaled_softmax(logits, n_words, *params) + 1e-300)
        ).sum()

    return min(
        product(np.geomspace(0.1, 10, 21).tolist(), [0.0, 0.5, 1.0, 2.0, 4.0, 8.0]),
        key=log_loss,
    )


def _temperature_scaled_softmax(
    logits: np.ndarray,
    n_words: np.ndarray,
    inverse_temperature: float,
    length_smoothing: float,
) -> np.ndarray:
    return _softmax(
        logits
        * (inverse_temperature * n_words / np.maximum(n_words + length_smoothing, 1))[
            :, None
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, probability `score`, and `rejected` flag (score below `min_score`).

    Prediction uses only `text` and runs in one pass without a shuffle. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model had no training data. Ties are broken by language name.
    """

    def predict_batch(batch: pa.RecordBatch) -> dict:
        predictions, scores = model.predict(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": predictions,
            "score": scores,
            "rejected": scores < min_score,
        }

    return map_texts(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        predict_batch,
        PREDICTION_SCHEMA,
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the documents that `identify_languages` would reject, preserving all columns."""
    return filter_texts(documents, lambda texts: model.predict(texts)[1] >= min_score)
