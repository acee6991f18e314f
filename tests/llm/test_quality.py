import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from spendloom.llm.quality import (
    fit_ordinal,
    hash_text_features,
    loss_gradients,
    score_quality,
    train_quality,
)
from spendloom.llm.queries import quality_grades, read_table
from spendloom.llm.sparse import sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def generate_graded_texts(seed, count):
    """Generate synthetic texts graded 1 to 5. Lower grades have more noise tokens and fewer reasoning words."""
    rng = random.Random(seed)
    grades = [rng.randint(1, 5) for _ in range(count)]
    return [
        generate_text(rng, 30) + " because" * 4 * grade + " ###" * 4 * (5 - grade)
        for grade in grades
    ], np.array(grades)


def test_ordinal_model_learns_five_grades_with_ordered_thresholds():
    (train_texts, train_grades), (test_texts, test_grades) = generate_graded_texts(
        0, 500
    ), generate_graded_texts(1, 200)
    model = fit_ordinal(string_array(train_texts), train_grades)
    tail_probs = model.tails(hash_text_features(string_array(test_texts)))
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(tail_probs) <= 0).all()
    assert np.abs(-np.diff(tail_probs) @ model.grades - test_grades).mean() < 0.35


def test_detects_repetition_in_unseen_vocabulary():
    def make_texts(alphabet):
        rng = random.Random(0)
        return string_array(
            f"{generate_text(rng, 60 // repeats, alphabet)} " * repeats
            for repeats in [10, 1] * 100
        )

    grades = np.arange(200) % 2
    tail_probs = fit_ordinal(make_texts("abcdefgh"), grades).tails(
        hash_text_features(make_texts("stuvwxyz"))
    )
    assert ((tail_probs[:, 1] > 0.5) == grades).all()


def test_tail_probabilities_match_reference_with_and_without_chunking():
    def reference_tail_probs(text):
        terms = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff ]+", (text or "").encode()
        )
        latent_score = 0.0
        for bucket, count in Counter(
            xxh3_64_intdigest(term) % (1 << 20) for term in terms
        ).items():
            term_freq = count / len(terms)
            latent_score += (
                model.weights[bucket] * term_freq**0.5
                + model.weights[min(count.bit_length() - 1, 7)] * term_freq
            )
        return [1, *(1 / (1 + np.exp(model.thresholds - latent_score))), 0]

    train_texts, grades = generate_graded_texts(0, 100)
    model = fit_ordinal(string_array(train_texts), grades)
    texts = [*generate_graded_texts(1, 10)[0], *EDGE_CASE_TEXTS]
    expected = pytest.approx(np.array(list(map(reference_tail_probs, texts))), abs=1e-4)
    assert model.tails(hash_text_features(string_array(texts))) == expected
    assert (
        np.vstack(
            [
                model.tails(hash_text_features(string_array([text]), part_bytes=50))
                for text in texts
            ]
        )
        == expected
    )


def test_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1.0, 0.2, 2.0, 0.5, -0.5, 0.1, 1.5])

    def tail_probs(params):
        return sigmoid(params[:5, None] - np.array([-np.inf, *params[5:], np.inf]))

    def loss(params):
        return -np.log(-np.diff(tail_probs(params))[np.arange(5), levels]).mean()

    numeric_gradients = [
        (loss(point + step) - loss(point - step)) / 2e-6
        for step in np.eye(len(point)) * 1e-6
    ]
    assert np.concatenate(loss_gradients(tail_probs(point), levels)) == pytest.approx(
        numeric_gradients, abs=1e-6
    )


def test_held_out_low_quality_documents_are_not_selected(spark, warehouse):
    graded_df = (
        quality_grades(spark, warehouse)
        .join(read_table(spark, warehouse, "labels"), "doc_id")
        .filter("held_out")
    )
    selected, labels, expected_grades = np.array(
        rows(graded_df, "selected", "quality", "expected_grade"), float
    ).T
    assert np.mean(selected == labels) > 0.97
    assert (
        expected_grades[labels == 0].mean() < 0.5
        and expected_grades[labels == 1].mean() > 1.5
    )


def test_edge_case_rows_get_grades_within_range(spark):
    texts, grades = generate_graded_texts(0, 100)
    ratings_df = make_df(
        spark,
        "doc_id bigint, grade int",
        [*enumerate(grades.tolist()), (0, None), (None, 9)] * 2,
    )
    model = train_quality(
        make_corpus(spark, [*enumerate(texts), (1, None)]), ratings_df
    )
    input_df = with_conflicting_columns(
        make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]),
        "selected",
    )
    graded_df = score_quality(input_df, model, min_grade=3.5)
    assert_conflicting_columns_preserved(graded_df)
    results = [
        row[1:]
        for row in rows(
            graded_df, "doc_id", "expected_grade", "tail_probability", "selected"
        )
    ]
    assert len(set(results[:5])) <= 2 and results[0] == results[3]
    assert all(
        1 <= grade <= 5 and selected == (tail_prob >= 0.5)
        for grade, tail_prob, selected in results
    )


def test_grade_is_zero_without_training_ratings(spark):
    model = train_quality(
        make_corpus(spark, []), make_df(spark, "doc_id bigint, grade int", [])
    )
    assert score_quality(make_corpus(spark, []), model, 1).collect() == []
    assert rows(score_quality(make_corpus(spark, [(1, "text")]), model, 1)) == [
        (1, "text", 0, 0, False)
    ]
