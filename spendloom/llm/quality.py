"""Quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a latent score, and ordered thresholds map it to grades:
``P(grade >= g) = sigmoid(weights . features - threshold[g])``. Because all grades share the weights, the cumulative
probabilities are monotonic, and a rare grade adds only one parameter.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm.arrays import lengths_to_offsets, parent_indices, segment_sums
from spendloom.llm.samples import SampleSize, draw_labelled_sample
from spendloom.llm.sparse import SparseRows, mini_batches, sigmoid, sum_by_column
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import (
    ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    byte_class,
    iter_text_chunks,
    batch_slices,
)

TRAINING_SAMPLE = SampleSize(rows=20_000, text_bytes=24 << 20)
BUCKETS = 1 << 20
REPETITION_LEVELS = 8
PUNCTUATION = byte_class(rb"[^0-9A-Za-z\x80-\xFF\x20]")

EPOCHS, FEWEST_STEPS, BATCH_SIZE = 4, 1000, 32
WEIGHT_RATE = 2.0
THRESHOLD_RATE = 0.2
FIRST_DAMPING = 0.1


@dataclass
class OrdinalModel:
    """Ordinal regression parameters. ``thresholds[i]`` separates ``grades[i]`` from the next higher grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and grade. The first column is 1, and an extra last column is 0."""
        return sigmoid(
            features.dot(self.weights)[:, None]
            - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def train_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    sample_size: SampleSize = TRAINING_SAMPLE,
    epochs: int = EPOCHS,
) -> OrdinalModel:
    """Fit a model on a bounded sample of the rated documents. The grades are the distinct values of ``grade_col``.

    Null grades and ids are ignored, and examples are deduplicated. If there are no examples, the only grade is 0.
    """
    return fit_ordinal(
        *draw_labelled_sample(documents, ratings, grade_col, sample_size), epochs
    )


def score_quality(
    documents: DataFrame, model: OrdinalModel, min_grade: float, min_prob: float = 0.5
) -> DataFrame:
    """Score the full ``text``, adding or replacing ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail probability is ``P(grade >= min_grade)``, and a document is selected if it is at least ``min_prob``. Null
    text is scored like empty text, from the thresholds alone. Long texts are processed in chunks. Empty input returns
    no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        tail_probs = broadcast_model.value.tails(hash_text_features(texts))
        grades = broadcast_model.value.grades
        min_grade_probs = tail_probs[:, np.searchsorted(grades, min_grade)]
        return [
            -np.diff(tail_probs) @ grades,
            min_grade_probs,
            min_grade_probs >= min_prob,
        ]

    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_text_columns(documents, ["text"], schema, score_batch)


def hash_text_features(texts: pa.Array, part_bytes: int = SLICE_BYTES) -> SparseRows:
    """Hash words and punctuation runs into features, weighted by the square root of their relative frequency.

    Additional features hold the fraction of the text made up of terms that occur once, twice, four times and so on.
    These capture repetition regardless of which terms are repeated.
    """
    counts = reduce(
        add,
        (
            _count_terms(chunk)
            for chunk, _ in iter_text_chunks(texts, ALPHANUMERIC, part_bytes)
        ),
    )
    freqs = (
        counts.values
        / segment_sums(counts.values.astype(float), counts.bounds)[counts.rows]
    ).astype(np.float32)
    level = np.minimum(np.log2(counts.values).astype(int), REPETITION_LEVELS - 1)
    repetition_features = np.bincount(
        counts.rows * REPETITION_LEVELS + level, freqs, len(texts) * REPETITION_LEVELS
    )
    row_ends = np.repeat(counts.bounds[1:], REPETITION_LEVELS)
    return SparseRows(
        lengths_to_offsets(counts.lengths + REPETITION_LEVELS),
        np.insert(
            counts.columns, row_ends, np.tile(np.arange(REPETITION_LEVELS), len(texts))
        ),
        np.insert(np.sqrt(freqs), row_ends, repetition_features),
    )


def fit_ordinal(
    texts: pa.Array, ratings: np.ndarray, epochs: int = EPOCHS, seed: int = 0
) -> OrdinalModel:
    """Maximise the likelihood by stochastic gradient descent, with AdaGrad updates for the weights.

    The thresholds are parameterised as the first threshold and the logs of the gaps between them, so they stay ordered.
    """
    grades, grade_indices = np.unique(
        ratings.astype(float) if len(ratings) else [0.0], return_inverse=True
    )
    cdf = np.cumsum(np.bincount(grade_indices))[:-1] / len(grade_indices)
    model = OrdinalModel(grades, np.log(cdf / (1 - cdf)), np.zeros(BUCKETS, np.float32))
    if len(grades) == 1:
        return model

    features = SparseRows.stacked(
        [hash_text_features(texts[batch_slice]) for batch_slice in batch_slices(texts)]
    )
    threshold_params = np.append(model.thresholds[0], np.log(np.diff(model.thresholds)))
    grad_sq_sum = np.full(BUCKETS, FIRST_DAMPING)
    for rows, lr_scale in mini_batches(
        len(features), BATCH_SIZE, epochs, FEWEST_STEPS, np.random.default_rng(seed)
    ):
        batch = features.take(rows)
        score_grad, threshold_grad = loss_gradients(
            model.tails(batch), grade_indices[rows]
        )
        feature_ids, weight_grad = sum_by_column(
            batch.columns, score_grad[batch.rows] * batch.values
        )
        grad_sq_sum[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            WEIGHT_RATE * lr_scale * weight_grad / np.sqrt(grad_sq_sum[feature_ids])
        )
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        threshold_params -= THRESHOLD_RATE * lr_scale * np.clip(param_grad, -1, 1)
        model.thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )
    return model


def loss_gradients(
    tail_probs: np.ndarray, grade_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood with respect to the latent scores and the thresholds."""
    p_at_least, p_above = (
        tail_probs[np.arange(len(grade_indices)), grade_indices + offset]
        for offset in (0, 1)
    )
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    threshold_grad = np.bincount(
        grade_indices, p_at_least * (1 - p_at_least) / likelihood, tail_probs.shape[1]
    )
    threshold_grad -= np.bincount(
        grade_indices + 1, p_above * (1 - p_above) / likelihood, tail_probs.shape[1]
    )
    return (p_at_least + p_above - 1) / len(grade_indices), threshold_grad[1:-1] / len(
        grade_indices
    )


def _count_terms(texts: pa.Array) -> SparseRows:
    terms_by_class = [
        Words.of(texts, word_bytes) for word_bytes in (ALPHANUMERIC, PUNCTUATION)
    ]
    rows = np.concatenate([parent_indices(terms.counts) for terms in terms_by_class])
    return SparseRows.counted(
        len(texts),
        rows,
        np.concatenate([terms.hashes() for terms in terms_by_class]) % BUCKETS,
    )
