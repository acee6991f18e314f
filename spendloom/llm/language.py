"""Language identification using averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Each text is represented by the mean embedding of its hashed byte n-grams, and a linear softmax classifier predicts its
language. Temperature scaling on held-out examples calibrates the probabilities, so low-confidence predictions can be
rejected at a specified risk level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    run_start_mask,
    segment_sums,
)
from spendloom.llm.samples import SampleSize, draw_sample
from spendloom.llm.sparse import SparseRows, mini_batches, softmax, sum_by_column
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import (
    ALPHABETIC,
    SLICE_BYTES,
    Words,
    flat_bytes,
    iter_text_chunks,
    batch_slices,
)
from spendloom.sources.workspace import materialize

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleSize(rows=20_000, text_bytes=6 << 20)

BUCKET_BITS = 18
GRAM_BYTES = (2, 3, 4)
# Subwords need over 100x the memory of their input bytes, so they are generated in chunks of this many bytes.
CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

DIMENSIONS = 16
EPOCHS = 3
FEWEST_STEPS = 300
BATCH_SIZE = 16
LEARNING_RATE = 0.3
CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Compute the language logits of each text, summing subword embeddings only once per distinct word."""
        if len(texts) == 1:
            return (
                subword_frequencies(texts).dot(self.embeddings).astype(float)
                @ self.output
            )
        words = Words.of(texts, ALPHABETIC, lower=True)
        codes, vocabulary = words.encoded()
        word_sums = np.zeros((len(vocabulary), self.embeddings.shape[1] + 1))
        for word_slice, ngrams in hash_subwords(vocabulary):
            word_sums[word_slice] += np.column_stack(
                [ngrams.dot(self.embeddings), ngrams.lengths]
            )
        text_sums = segment_sums(word_sums.take(codes, axis=0), words.bounds)
        return text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1) @ self.output


def train_language_model(
    documents: DataFrame,
    sample_size: SampleSize = TRAINING_SAMPLE,
    epochs: int = EPOCHS,
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a non-null ``lang`` and at least one letter in ``text``.

    The sample is balanced across languages as far as their row counts allow, and examples are deduplicated. If there
    are more languages than ``sample_size.rows``, only the most frequent are included.
    """
    examples = documents.select("text", F.col("lang").alias("label")).filter(
        F.col("label").isNotNull()
    )
    label_counts = materialize(
        examples.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(sample_size.rows)
    )
    valid_examples = examples.join(F.broadcast(label_counts), "label").filter(
        F.col("text").rlike(r"\p{L}")
    )
    return fit_languages(
        *draw_sample(valid_examples, sample_size, F.col("count")), epochs
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Classify the full ``text`` and add or replace ``lang_pred``, its probability ``lang_score`` and ``lang_rejected``.

    A text is rejected if its top probability is below ``min_confidence``; ties between languages are broken
    alphabetically. A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model with no
    languages labels every text ``und`` but does not reject those with letters. Long texts are processed in chunks,
    whether or not they contain spaces. Empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not len(broadcast_model.value.languages):
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                ~has_letters,
            ]
        probs = softmax(broadcast_model.value.logits(texts))
        scores = probs.max(axis=1) * has_letters
        predictions = np.where(
            has_letters,
            broadcast_model.value.languages[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return [predictions, scores, ~has_letters | (scores < min_confidence)]

    schema = "lang_pred string, lang_score double, lang_rejected boolean"
    return with_text_columns(documents, ["text"], schema, predict_batch)


def hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[slice, SparseRows]]:
    """Yield a vocabulary slice and its hashed byte n-grams per chunk, padding words with spaces to mark boundaries.

    A single word's n-grams may span several chunks.
    """
    data, bounds = flat_bytes(
        pc.binary_join_element_wise(b"", vocabulary.cast(pa.binary()), b"", b" ")
    )
    for start in range(0, len(data), CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, len(data))
        word_slice = slice(
            np.searchsorted(bounds, start, side="right") - 1,
            np.searchsorted(bounds, stop),
        )
        lengths = np.diff(
            bounds[word_slice.start : word_slice.stop + 1].clip(start, stop)
        )
        remaining_bytes = np.repeat(bounds[1:][word_slice], lengths) - np.arange(
            start, stop
        )
        chunk = data[start : stop + max(GRAM_BYTES)].astype(np.uint32)
        packed_windows = sum(
            np.roll(chunk, -offset) << 8 * offset for offset in range(max(GRAM_BYTES))
        )[: len(remaining_bytes)]
        ngrams = np.column_stack(
            [packed_windows & np.uint32((1 << 8 * size) - 1) for size in GRAM_BYTES]
        )
        buckets = (ngrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(np.int32)
        within_word = (remaining_bytes[:, None] >= GRAM_BYTES).ravel()
        yield word_slice, SparseRows(
            lengths_to_offsets(lengths) * len(GRAM_BYTES), buckets.ravel(), within_word
        ).with_values(within_word)


def subword_frequencies(text: pa.Array) -> SparseRows:
    """Return the relative frequency of each subword hash bucket in a single text of any length."""
    partial_counts = []
    for chunk, _ in iter_text_chunks(text, ALPHABETIC, SLICE_BYTES):
        codes, vocabulary = Words.of(chunk, ALPHABETIC, lower=True).encoded()
        word_counts = np.bincount(codes)
        for word_slice, ngrams in hash_subwords(vocabulary):
            partial_counts.append(
                (ngrams.columns, word_counts[word_slice][ngrams.rows])
            )
            partial_counts = [sum_by_column(*map(np.concatenate, zip(*partial_counts)))]
    buckets, counts = (
        partial_counts[0] if partial_counts else np.zeros((2, 0), np.int32)
    )
    return SparseRows(
        np.array([0, len(buckets)]),
        buckets,
        (counts / max(counts.sum(), 1)).astype(np.float32),
    )


def fit_languages(
    texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0
) -> LanguageModel:
    """Train the classifier, holding out every fifth example of each language for calibration."""
    languages, classes = np.unique(labels.astype(str), return_inverse=True)
    if not len(languages):
        return LanguageModel(
            languages, np.zeros((1 << BUCKET_BITS, 0)), np.zeros((0, 0))
        )
    class_order = np.argsort(classes, kind="stable")
    is_holdout = np.empty(len(classes), bool)
    is_holdout[class_order] = (
        positions_in_runs(run_start_mask(classes[class_order])) + 1
    ) % CALIBRATE_EVERY == 0
    rng = np.random.default_rng(seed)
    embeddings, output_weights = _fit_sgd(
        texts.filter(~is_holdout), classes[~is_holdout], epochs, rng
    )
    # With few languages the output layer is low-rank. Projecting onto its basis shrinks the embeddings
    # without changing the logits.
    basis, output_weights = np.linalg.qr(output_weights)
    uncalibrated = LanguageModel(languages, embeddings @ basis, output_weights)
    if not is_holdout.any():
        return uncalibrated
    holdout_texts = texts.filter(is_holdout)
    logits = np.vstack(
        [
            uncalibrated.logits(holdout_texts[row_slice])
            for row_slice in batch_slices(holdout_texts)
        ]
    )
    one_hot_labels = classes[is_holdout, None] == np.arange(len(languages))
    return LanguageModel(
        languages,
        uncalibrated.embeddings,
        output_weights / fit_temperature(logits, one_hot_labels),
    )


def fit_temperature(logits: np.ndarray, one_hot_labels: np.ndarray) -> float:
    """Grid-search the softmax temperature that minimizes cross-entropy.

    Label smoothing allows for one more error than observed (Platt, 1999), avoiding overconfidence on error-free samples.
    """
    smoothing = 1 / (len(one_hot_labels) + 2)
    targets = one_hot_labels * (1 - smoothing) + smoothing / one_hot_labels.shape[1]
    temperatures = np.geomspace(0.05, 50, 121)
    return min(
        temperatures,
        key=lambda temperature: -(
            targets * np.log(softmax(logits / temperature) + 1e-300)
        ).sum(),
    )


def _fit_sgd(
    texts: pa.Array, classes: np.ndarray, epochs: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy with mini-batch SGD. AdaGrad updates let rare subwords learn as fast as common ones."""
    features = SparseRows.stacked(
        [subword_frequencies(texts[row : row + 1]) for row in range(len(texts))]
    )
    class_ids = np.arange(classes.max() + 1)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, len(class_ids))
    ).astype(np.float32)
    squared_grad_sums = np.full(len(embeddings), 1e-12, np.float32)
    for rows, lr_scale in mini_batches(
        len(features), BATCH_SIZE, epochs, FEWEST_STEPS, rng
    ):
        batch = features.take(rows)
        hidden = batch.dot(embeddings)
        errors = (
            softmax(hidden @ output_weights) - (classes[rows, None] == class_ids)
        ) / BATCH_SIZE
        active_buckets, gradient = sum_by_column(
            batch.columns,
            (errors @ output_weights.T)[batch.rows] * batch.values[:, None],
        )
        squared_grad_sums[active_buckets] += (gradient**2).mean(axis=1)
        embeddings[active_buckets] -= (
            LEARNING_RATE
            * lr_scale
            * gradient
            / np.sqrt(squared_grad_sums[active_buckets])[:, None]
        )
        output_weights -= LEARNING_RATE * lr_scale * hidden.T @ errors
    return embeddings, output_weights
