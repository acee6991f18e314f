"""Tests for toxicity scoring. The insults and groups in the test data are fictional."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from spendloom.llm.queries import in_fold, read_table, toxicity_scores
from spendloom.llm.sparse import SparseRows
from spendloom.llm.toxicity import (
    FactorizationMachine,
    fit_machine,
    hash_term_features,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def generate_labelled_comments(seed, count):
    """Generate labelled comments where each slur is toxic for only one group, so no single word predicts the label."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    texts = [
        f"{['grub', 'snarl'][slur]} {generate_text(rng, 8)} {['elves', 'trolls'][group]}"
        for slur, group in pairs
    ]
    return string_array(texts), np.array([slur == group for slur, group in pairs])


def test_learns_term_interactions_where_linear_model_fails():
    test_texts, test_labels = generate_labelled_comments(1, 300)
    accuracy = {
        rank: np.mean(
            (
                fit_machine(*generate_labelled_comments(0, 600), rank).probabilities(
                    test_texts
                )
                > 0.5
            )
            == test_labels
        )
        for rank in (0, 4)
    }
    assert accuracy[0] < 0.65 and accuracy[4] > 0.95


def test_learns_interactions_among_many_rare_terms():
    def generate_posts(count):
        """Generate labelled posts that are toxic when the insult and group indices have the same parity."""
        pairs = [(rng.randrange(30), rng.randrange(30, 60)) for _ in range(count)]
        texts = (
            f"{terms[insult]} {generate_text(rng, 8)} {terms[group]}"
            for insult, group in pairs
        )
        return string_array(texts), np.array(
            [insult % 2 == group % 2 for insult, group in pairs]
        )

    rng = random.Random(0)
    terms = ["".join(rng.choices("klmnopqrstuvwxyz", k=6)) for _ in range(60)]
    train_data, (test_texts, test_labels) = generate_posts(12_000), generate_posts(1000)
    accuracy = {
        rank: np.mean(
            (fit_machine(*train_data, rank).probabilities(test_texts) > 0.5)
            == test_labels
        )
        for rank in (0, 4)
    }
    assert accuracy[0] < 0.56 and accuracy[4] > 0.9


def test_probabilities_match_reference_implementation():
    def reference_probability(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        terms = [
            (term_type, word[:prefix_len])
            for word in words
            for term_type, prefix_len in enumerate([None, 3, 5, 7])
        ]
        counts = Counter(
            model.slots[(xxh3_64_intdigest(term.encode()) + term_type) % (1 << 22)]
            for term_type, term in terms
        )
        scaled_counts = {
            slot: (count / (1 + len(words) / 100) ** 0.5) ** 0.5
            for slot, count in counts.items()
            if slot
        }
        l2_norm = (
            sum(
                value**2
                for slot, value in scaled_counts.items()
                if model.is_common[slot]
            )
            ** 0.5
            + 1e-9
        )
        x = {
            slot: value
            * (
                model.salience[slot, (value >= 1) + (value >= 1.3)]
                + model.is_common[slot] / l2_norm
            )
            for slot, value in scaled_counts.items()
        }
        interactions = sum(
            model.factors[i] @ model.factors[j] * x[i] * x[j]
            for i, j in combinations(x, 2)
        )
        return 1 / (
            1
            + np.exp(
                -model.bias
                - sum(model.weights[slot] * x[slot] for slot in x)
                - interactions
            )
        )

    model = fit_machine(*generate_labelled_comments(0, 200))
    texts = [
        *generate_labelled_comments(1, 20)[0].to_pylist(),
        "Grub GRUB, elves!",
        *EDGE_CASE_TEXTS,
    ]
    assert model.probabilities(string_array(texts)) == pytest.approx(
        list(map(reference_probability, texts)), abs=1e-4
    )


def test_chunking_preserves_term_features():
    text = string_array([generate_text(random.Random(0), 300, "abcé,")])
    unchunked = hash_term_features(text)
    chunked = hash_term_features(text, part_bytes=20)
    assert np.array_equal(unchunked.columns, chunked.columns) and np.allclose(
        unchunked.values, chunked.values
    )


def test_flags_repeated_stem_but_not_single_occurrence():
    def generate_posts(seed, count):
        """Generate posts that all contain the stem. The rare toxic ones repeat it three more times with random suffixes."""
        rng = random.Random(seed)
        labels = np.arange(count) % 40 == 0
        slurs = [
            [f"grubber{generate_text(rng, 1)}" for _ in range(4 if label else 1)]
            for label in labels
        ]
        return (
            string_array(
                " ".join([generate_text(rng, rng.randint(50, 300)), *words])
                for words in slurs
            ),
            labels,
        )

    test_texts, test_labels = generate_posts(1, 400)
    assert np.array_equal(
        fit_machine(*generate_posts(0, 240)).probabilities(test_texts) >= 0.3,
        test_labels,
    )


def test_logit_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        None, None, None, 0.5, rng.normal(size=6), rng.normal(size=(6, 3))
    )
    x = rng.random(6)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i in range(6)
        for j in range(i)
    )
    logits, _, _ = model.forward(SparseRows(np.array([0, 0, 6]), np.arange(6), x))
    assert np.allclose(logits, [0.5, 0.5 + model.weights @ x + interactions])


def test_held_out_toxic_documents_are_flagged(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.1")
    scores_df = (
        toxicity_scores(spark, warehouse_dir)
        .join(read_table(spark, warehouse_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    predicted, is_toxic = np.array(rows(scores_df, "predicted", "toxic"), bool).T
    assert predicted[is_toxic].mean() > 0.9 and predicted[~is_toxic].mean() < 0.01


def test_folds_are_assigned_by_doc_id_checksum(spark):
    ids_df = make_df(spark, "doc_id bigint", [(None,), (0,), (5,), (7,)])
    assert rows(ids_df.filter(in_fold(2, 4))) == [(5,), (7,)] and rows(
        ids_df.filter(~in_fold(2, 4))
    ) == [(None,), (0,)]


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(0)
    train_rows = [(n, generate_text(rng, 20) + " grub" * (n % 2)) for n in range(200)]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*((n, n % 2) for n in range(200)), (0, None), (None, 1)] * 2,
    )
    model = train_toxicity(
        make_corpus(spark, [*train_rows, (0, None), (None, "grub")] * 2), labels_df
    )

    long_text = generate_text(rng, 30_000)
    input_rows = [
        *enumerate([long_text, long_text + " GRUB" * 20, *EDGE_CASE_TEXTS]),
        (None, "grub"),
        (None, "grub"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_corpus(spark, input_rows), "toxicity"), model
    )
    assert_conflicting_columns_preserved(scored_df)
    (
        null_id_score,
        duplicate_score,
        clean_score,
        toxic_score,
        null_text_score,
        empty_score,
        *other_scores,
    ) = (score for _, score in rows(scored_df, "doc_id", "toxicity"))
    assert (
        null_id_score == duplicate_score > 0.5
        and toxic_score > 0.5
        and null_text_score == empty_score
    )
    assert all(
        0 <= score < 0.3 for score in [clean_score, null_text_score, *other_scores]
    )


def test_model_trained_on_empty_tables_flags_nothing(spark):
    model = train_toxicity(
        make_corpus(spark, []), make_df(spark, "doc_id bigint, toxic int", [])
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
    assert model.probabilities(string_array(EDGE_CASE_TEXTS)).max() < 0.3
