"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.pii import ANNOTATIONS_TYPE, find_pii, predict_spans, train_pii_model
from spendloom.llm.pii_examples import build_weakly_labelled_examples
from spendloom.llm.pii_rules import ruled_spans
from spendloom.llm.queries import personal_data
from spendloom.llm.semi_crf import Segments, SemiCrf
from spendloom.llm.storage import load_model, save_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_.@-+ (é٣01\U0001d419",
    "@b.c",
    "255.",
    "256.",
    "0007.",
    "1.2.3.4",
    "4242",
    "4242 4242",
    "+1 555",
]


def reference_rule_matches(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        if kind == "card":
            return (
                14 <= len(digits) <= 19
                and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
            )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        return kind == "email" or 10 <= len(digits) <= 15

    return [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid_match(kind, m[0])
    ]


def enumerate_labellings(bounds, n_labels, min_start=0):
    """Yield every labelling of every set of non-overlapping segments."""
    yield []
    for segment, (start, stop) in enumerate(bounds):
        for label in range(n_labels if start >= min_start else 0):
            yield from (
                [(segment, label), *rest]
                for rest in enumerate_labellings(bounds, n_labels, stop)
            )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sentences = (
        generate_text(rng, 6).capitalize() + rng.choice(".,") for _ in range(500)
    )
    return make_corpus(spark, [(0, " ".join(sentences))])


@pytest.fixture(scope="module")
def model(documents):
    return train_pii_model(build_weakly_labelled_examples(documents))


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
@example(
    "a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 999.1.2.3.4 4242-4242 42424242 +1 (555) 555-0100."
)
def test_rule_spans_match_reference_regexes(text):
    assert ruled_spans(text) == reference_rule_matches(text)


@pytest.mark.parametrize("seed", range(10))
def test_crf_marginals_and_best_labelling_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = sorted(
        {
            (start, start + rng.integers(1, 4))
            for start in rng.choice([0, 1, 2, 3, 4, 9, 10], 9)
        }
    )
    segments = Segments(*np.array(bounds).T, np.arange(len(bounds))[:, None])
    crf = SemiCrf(
        np.array(["a", "b"]),
        rng.normal(-0.5, 2, (len(bounds), 2)),
        rng.normal(0, 1.5, (2, 2)),
    )

    labellings = list(enumerate_labellings(bounds, 2))
    label_counts = np.zeros((len(labellings), len(bounds), 2))
    transition_counts = np.zeros((len(labellings), 2, 2))
    for i, labelling in enumerate(labellings):
        for segment, label in labelling:
            label_counts[i, segment, label] = 1
        for (from_segment, from_label), (to_segment, to_label) in pairwise(labelling):
            transition_counts[i, from_label, to_label] += (
                bounds[from_segment][1] == bounds[to_segment][0]
            )
    potentials = np.exp(
        (label_counts * crf.weights).sum(axis=(1, 2))
        + (transition_counts * crf.transitions).sum(axis=(1, 2))
    )
    for actual, counts in zip(
        crf.expectations(segments), (label_counts, transition_counts)
    ):
        assert actual == pytest.approx(np.average(counts, axis=0, weights=potentials))

    candidates = list(zip(*crf.viable(crf.scores(segments.features))))
    best_indices = crf.best_labelling(
        [
            (*bounds[segment], label, crf.weights[segment, label])
            for segment, label in candidates
        ]
    )
    assert [candidates[i] for i in best_indices] == labellings[potentials.argmax()]


def test_predicts_exact_spans_and_entity_types_on_held_out_examples(documents, model):
    examples = build_weakly_labelled_examples(documents, planted=1000, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.pii_spans}
    spans = predict_spans([row.text for row in examples], model)
    actual = {
        (i, *span) for i, example_spans in enumerate(spans) for span in example_spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to jane [at] example [dot] org, please.",
            [("email", "jane [at] example [dot] org")],
        ),
        (
            "Ask for Dr. Ada Quill on (212) 555-0147 today.",
            [("person", "Dr. Ada Quill"), ("phone", "(212) 555-0147")],
        ),
        ("She moved to 21 Maple Street in 2019.", [("address", "21 Maple Street")]),
        (
            "Paid with 4242.4242.4242.4242 and not with 4242.4242.4242.4243.",
            [("card", "4242.4242.4242.4242")],
        ),
        (
            f'Set password = "{"0a1b" * 8}" after commit {"9f8e" * 10}.',
            [("secret", "0a1b" * 8)],
        ),
        ("Version 3.11.2 came out on 2023-02-17 and costs $19.99 for 250 users.", []),
    ],
)
def test_model_detects_pii_missed_by_rules(model, text, expected):
    assert not ruled_spans(text)
    assert [
        (kind, text[start:stop])
        for kind, start, stop in predict_spans([text], model)[0]
    ] == expected


def test_predicted_spans_are_independent_of_tile_size(documents, model):
    text = "".join(
        row.text
        for row in build_weakly_labelled_examples(
            documents, planted=150, seed=2
        ).collect()
    )
    tiled_spans, untiled_spans = (
        predict_spans([text], model, tile_size) for tile_size in (37, len(text))
    )
    assert tiled_spans == untiled_spans and len(untiled_spans[0]) > 100


def test_redacts_spans_and_preserves_edge_case_rows(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    redacted = {
        "é\U0001d419 a@b.example, +1 (212) 555-0147 or 212-555-0148": "é\U0001d419 <email>, <phone> or <phone>",
        "1" * 2_000_000
        + " "
        + "x" * 2_000_000
        + " 10.0.0.1": "1" * 2_000_000
        + " "
        + "x" * 2_000_000
        + " <ip>",
        # Two rules match: the IP span is nested inside the email span.
        "me@10.0.0.1": "<email>",
    }
    texts = [*redacted, *EDGE_CASE_TEXTS]
    input_df = with_conflicting_columns(
        make_corpus(spark, [*enumerate(texts), (None, None), (0, texts[0])]),
        "pii_spans",
    )
    result_df = find_pii(
        input_df, load_model(spark, SemiCrf, f"{tmp_path}/model"), redact=True
    )
    assert_conflicting_columns_preserved(result_df)
    actual = result_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["text"] == [
        redacted.get(text, text) for text in [texts[0], *texts, None]
    ]
    expected = [
        ("email", 3, 14, True),
        ("phone", 16, 33, True),
        ("phone", 37, 49, False),
    ]
    assert [tuple(span.values()) for span in actual["pii_spans"][0]] == expected
    assert not any(actual["pii_spans"][len(redacted) + 1 :])


def test_model_without_training_examples_returns_only_rule_spans(spark):
    unlabelled_df = spark.createDataFrame(
        [("1", None), (None, []), ("2", [None])],
        f"text string, pii_spans {ANNOTATIONS_TYPE}",
    )
    (row,) = find_pii(
        make_corpus(spark, [(1, "a@b.example 212-555-0148")]),
        train_pii_model(unlabelled_df),
    ).collect()
    assert row.pii_spans == [("email", 0, 11, True)]


def test_sample_corpus_has_all_rule_spans_and_no_false_positives(spark, warehouse):
    result = personal_data(spark, warehouse).toArrow().sort_by("doc_id").to_pylist()
    texts = query_corpus(
        warehouse, "SELECT coalesce(text, '') AS text FROM documents ORDER BY doc_id"
    )["text"].to_pylist()
    model_detections = []
    for row, text in zip(result, texts, strict=True):
        reference_spans = [
            ":".join(map(str, span))
            for span in sorted(reference_rule_matches(text), key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"] == sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in reference_spans)
            for kind in PATTERNS
        )
        spans = list(filter(None, row["spans"].split(",")))
        assert [span for span in spans if span in reference_spans] == reference_spans
        model_spans = (span.split(":") for span in spans if span not in reference_spans)
        model_detections += [
            (kind, text[int(start) : int(stop)]) for kind, start, stop in model_spans
        ]
    # The rules miss a number that is directly followed by another, but match it in isolation.
    assert all(
        (kind, 0, len(value)) in reference_rule_matches(value)
        for kind, value in model_detections
        if kind != "secret"
    )
    secrets = [
        secret
        for text in texts
        for secret in re.findall(r'(?i)token\W+(\w{40})"', text)
    ]
    assert (
        secrets
        and [value for kind, value in model_detections if kind == "secret"] == secrets
    )
