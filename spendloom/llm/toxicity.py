"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text adds the dot product of their
vectors to the logit. An insult that co-occurs with a group mention can therefore score higher than the two separately.
The pairwise interactions are summed in linear time, as half the difference between the squared sum and sum of squares.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import parent_indices, segment_sums
from spendloom.llm.samples import SampleSize, draw_labelled_sample
from spendloom.llm.sparse import SparseRows, mini_batches, sigmoid, sum_by_column
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import (
    ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    hash_each,
    iter_text_chunks,
    batch_slices,
)

TRAINING_SAMPLE = SampleSize(rows=20_000, text_bytes=24 << 20)
BUCKETS = 1 << 22
STEM_LENGTHS = (3, 5, 7)

# A term is selected if it is significantly associated with the label (a G statistic of 8 is p = 0.005), or if its
# relative or absolute document frequency is high enough to learn effects that only appear in pairwise interactions.
MIN_EVIDENCE = 8.0
COMMON_SHARE, COMMON_HOLDERS = 0.05, 200
MIN_DOC_FREQUENCY = 3

# A stem may be harmless when rare in a text but predictive when frequent, so its association with the label is
# measured at each of these thresholds: any occurrence, and at least two or three occurrences in a hundred words.
TERM_WEIGHT_THRESHOLDS = (0.0, 1.0, 1.3)
SALIENCE_SCALE = 3.0

EPOCHS, FEWEST_STEPS, BATCH_SIZE = 4, 1000, 32
LEARNING_RATE, WEIGHT_DECAY = 0.5, 1e-4
FACTOR_RATE = 0.3
FACTOR_DECAY = 1e-3
FIRST_DAMPING = 1e-3


@dataclass
class FactorizationMachine:
    """``slots`` maps each hash bucket to a row of the other arrays. Slot 0 is reserved for ignored terms."""

    slots: np.ndarray
    salience: np.ndarray
    is_common: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.forward(self.features(hash_term_features(texts)))[0])

    def features(self, terms: SparseRows) -> SparseRows:
        """Scale each term weight by its salience at that weight, and add the L2-normalized weights of common terms."""
        slots = self.slots[terms.columns]
        selected = SparseRows(terms.bounds, slots, terms.values).with_values(
            terms.values * (slots > 0)
        )
        common_weights = selected.values * self.is_common[selected.columns]
        norms = np.sqrt(segment_sums(common_weights**2, selected.bounds) + 1e-9)
        salience = self.salience[
            selected.columns,
            np.searchsorted(TERM_WEIGHT_THRESHOLDS, selected.values, side="right") - 1,
        ]
        return selected.with_values(
            selected.values * salience + common_weights / norms[selected.rows]
        )

    def forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit per row, the weighted latent vector per term, and the sum of those vectors per row."""
        vectors = self.factors.take(features.columns, axis=0) * features.values[:, None]
        vector_sums = segment_sums(vectors, features.bounds)
        interactions = (
            (vector_sums**2).sum(axis=1)
            - segment_sums(np.einsum("ij,ij->i", vectors, vectors), features.bounds)
        ) / 2
        return (
            self.bias + features.dot(self.weights) + interactions,
            vectors,
            vector_sums,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_size: SampleSize = TRAINING_SAMPLE,
    rank: int = 4,
    epochs: int = EPOCHS,
) -> FactorizationMachine:
    """Fit a model to a sample of the labelled documents, capped at ``sample_size``. A label above 0 means toxic.

    Null labels and ids are ignored, and examples are deduplicated. With no examples, all texts get the same low score.
    """
    texts, label_values = draw_labelled_sample(
        documents, labels, label_col, sample_size
    )
    return fit_machine(texts, label_values > 0, rank, epochs)


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace ``toxicity``, the probability that the whole ``text`` is toxic.

    Nulls are scored as empty texts, long texts are processed in chunks, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    text = F.make_valid_utf8("text")
    return with_text_columns(
        documents,
        [text],
        "toxicity double",
        lambda texts: [broadcast_model.value.probabilities(texts)],
    )


def hash_term_features(texts: pa.Array, part_bytes: int = SLICE_BYTES) -> SparseRows:
    """Hash each text's words and stems into buckets, weighted by sublinear, length-normalized term frequency."""
    counts = reduce(
        add,
        (
            _count_terms(chunk)
            for chunk, _ in iter_text_chunks(texts, ALPHANUMERIC, part_bytes)
        ),
    )
    n_words = segment_sums(counts.values.astype(float), counts.bounds) / (
        1 + len(STEM_LENGTHS)
    )
    return counts.with_values(
        np.sqrt(counts.values / np.sqrt(1 + n_words / 100)[counts.rows])
    )


def _count_terms(texts: pa.Array) -> SparseRows:
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    codes, vocabulary = words.encoded()
    vocab_strings = vocabulary.view(pa.large_string())
    forms = [
        vocabulary,
        *(
            pc.utf8_slice_codeunits(vocab_strings, 0, size).view(pa.large_binary())
            for size in STEM_LENGTHS
        ),
    ]
    buckets = [
        ((hash_each(form) + np.uint64(salt)) % BUCKETS)[codes]
        for salt, form in enumerate(forms)
    ]
    return SparseRows.counted(
        len(texts),
        np.tile(parent_indices(words.counts), len(forms)),
        np.concatenate(buckets),
    )


def fit_machine(
    texts: pa.Array,
    toxic: np.ndarray,
    rank: int = 4,
    epochs: int = EPOCHS,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model by minimizing logistic loss with stochastic gradient descent. Rank 0 gives a linear model.

    The latent vectors use AdaGrad. They are initialized near zero, where plain SGD would leave rare terms stuck.
    """
    rng = np.random.default_rng(seed)
    hashed_batches = [
        (hash_term_features(texts[row_slice]), toxic[row_slice])
        for row_slice in batch_slices(texts)
    ]
    buckets, salience, is_common = _select_terms(hashed_batches, toxic)
    slots = np.zeros(BUCKETS, np.int32)
    slots[buckets] = np.arange(1, len(buckets) + 1)
    model = FactorizationMachine(
        slots,
        salience=np.vstack([np.zeros(len(TERM_WEIGHT_THRESHOLDS)), salience]).astype(
            np.float32
        ),
        is_common=np.append(False, is_common),
        bias=float(np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 1))),
        weights=np.zeros(len(buckets) + 1, np.float32),
        factors=rng.normal(0, 0.05, (len(buckets) + 1, rank)).astype(np.float32),
    )
    if not hashed_batches:
        return model

    features = SparseRows.stacked(
        [model.features(terms) for terms, _ in hashed_batches]
    )
    squared_grad_sums = np.full((len(model.factors), 1), FIRST_DAMPING, np.float32)
    for rows, lr_scale in mini_batches(
        len(features), BATCH_SIZE, epochs, FEWEST_STEPS, rng
    ):
        batch = features.take(rows)
        lr = LEARNING_RATE * lr_scale
        logits, vectors, vector_sums = model.forward(batch)
        errors = ((sigmoid(logits) - toxic[rows]) / BATCH_SIZE).astype(np.float32)
        row_indices = batch.rows
        linear_grads = (errors[row_indices] * batch.values)[:, None]
        active_slots, gradient = sum_by_column(
            batch.columns,
            np.hstack(
                [linear_grads, linear_grads * (vector_sums[row_indices] - vectors)]
            ),
        )
        gradient /= max(1, np.linalg.norm(gradient))
        model.bias -= lr * float(errors.sum())
        model.weights[active_slots] -= lr * (
            gradient[:, 0] + WEIGHT_DECAY * model.weights[active_slots]
        )
        squared_grad_sums[active_slots] += (gradient[:, 1:] ** 2).sum(
            axis=1, keepdims=True
        )
        step = (
            FACTOR_RATE
            * lr_scale
            * gradient[:, 1:]
            / np.sqrt(squared_grad_sums[active_slots])
        )
        model.factors[active_slots] -= (
            step + lr * FACTOR_DECAY * model.factors[active_slots]
        )
    return model


def _select_terms(
    hashed_batches: list[tuple[SparseRows, np.ndarray]], toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the selected buckets, their salience at each of ``TERM_WEIGHT_THRESHOLDS``, and whether they are common.

    Only a few words determine a text's label. Keeping the hundreds of others would let the model overfit the sample.
    """
    buckets = np.flatnonzero(
        _document_frequencies(hashed_batches, 0).sum(axis=0, dtype=np.int32)
        >= MIN_DOC_FREQUENCY
    )
    doc_freqs = [
        _document_frequencies(hashed_batches, threshold)[:, buckets]
        for threshold in TERM_WEIGHT_THRESHOLDS
    ]
    is_common = doc_freqs[0].sum(axis=0) >= min(
        COMMON_SHARE * len(toxic), COMMON_HOLDERS
    )
    salience = np.maximum.accumulate(
        np.column_stack([_salience(counts, toxic) for counts in doc_freqs]), axis=1
    )
    is_selected = is_common | salience.any(axis=1)
    return buckets[is_selected], salience[is_selected], is_common[is_selected]


def _document_frequencies(
    hashed_batches: list[tuple[SparseRows, np.ndarray]], min_weight: float
) -> np.ndarray:
    """Count, per class (non-toxic, toxic), the texts in which each bucket has a weight of at least ``min_weight``."""
    doc_freqs = np.zeros(2 * BUCKETS, np.int32)
    for terms, labels in hashed_batches:
        np.add.at(
            doc_freqs,
            (labels[terms.rows] * BUCKETS + terms.columns)[terms.values >= min_weight],
            np.int32(1),
        )
    return doc_freqs.reshape(2, BUCKETS)


def _salience(doc_freqs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Compute each term's salience, which grows slowly with its G statistic and quadratically with its class purity."""
    class_sizes = np.array([[(~toxic).sum()], [toxic.sum()]])
    class_priors = (class_sizes + 1e-9) / (len(toxic) + 2e-9)
    g_statistic = np.zeros(doc_freqs.shape[1])
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = np.maximum(observed.sum(axis=0) * class_priors, 1e-9)
        g_statistic += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    p_toxic_given_term = (doc_freqs[1] + class_priors[1]) / (doc_freqs.sum(axis=0) + 1)
    purity = (p_toxic_given_term - class_priors[1]) / class_priors.max()
    return (
        SALIENCE_SCALE
        * np.sqrt(np.log(np.maximum(g_statistic / MIN_EVIDENCE, 1)))
        * purity**2
    )
