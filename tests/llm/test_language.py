"""Tests for language identification. Generated cases use synthetic languages, each with its own alphabet."""

import random
import re

import numpy as np
import pytest

from spendloom.llm import language
from spendloom.llm.language import (
    fit_temperature,
    identify_languages,
    train_language_model,
)
from spendloom.llm.queries import language_predictions, read_table
from spendloom.llm.samples import SampleSize
from spendloom.llm.sparse import mini_batches, softmax
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import rows

LETTERS = {"north": "aeklmn", "south": "aeprst", "rare": "aeöüvw"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["north"] * 2000 + ["south"] * 300 + ["rare"] * 15
    examples = [
        (None, generate_text(rng, 30, LETTERS[lang]), lang) for lang in languages
    ]
    invalid_examples = [(1, None, "ghost"), (2, "123", "ghost"), (3, "word", None)]
    return train_language_model(
        make_corpus(spark, examples + invalid_examples, "lang string"),
        SampleSize(120, 1 << 20),
    )


def test_learns_rare_language_from_small_sample(spark, model):
    rng = random.Random(1)
    unseen_df = make_corpus(
        spark,
        [(0, generate_text(rng, 30, LETTERS[lang]), lang) for lang in [*LETTERS] * 20],
        "lang string",
    )
    assert list(model.languages) == sorted(LETTERS)
    assert (
        identify_languages(unseen_df, model)
        .filter("lang_pred != lang OR lang_rejected")
        .collect()
        == []
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    rng = random.Random(2)
    mostly_south = f"{generate_text(rng, 2000, LETTERS['north'])} {generate_text(rng, 40_000, LETTERS['south'])}"
    input_df = make_corpus(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, "жизнь прекрасна", mostly_south, None]
        ],
    )
    predictions_df = identify_languages(
        with_conflicting_columns(input_df, "lang_pred"), model
    )
    assert_conflicting_columns_preserved(predictions_df)
    actual = {
        text: prediction
        for text, *prediction in rows(
            predictions_df, "text", "lang_pred", "lang_score", "lang_rejected"
        )
    }
    assert [text for text in EDGE_CASE_TEXTS if actual[text] == ["und", 0, True]] == [
        None,
        "",
        " \t\n",
        "123 456",
        "?!",
    ]
    assert actual["жизнь прекрасна"][0] in LETTERS and actual["жизнь прекрасна"][2]
    assert actual[mostly_south][::2] == ["south", False]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    assert fit_temperature(
        logits * 5, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(5, rel=0.1)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, warehouse):
    predictions_df = language_predictions(spark, warehouse).join(
        read_table(spark, warehouse, "documents"), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out")
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_df = make_corpus(spark, [], "lang string")
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "word"), (2, "42")]), empty_model
    )
    assert rows(predictions_df) == [
        (1, "word", "und", 0, False),
        (2, "42", "und", 0, True),
    ]


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 17])
def test_logits_match_reference_subword_mean_for_any_chunk_size(
    model, monkeypatch, chunk_bytes
):
    def reference_logits(text):
        words = [
            b" %s " % word
            for word in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        ngrams = [
            word[start : start + size]
            for word in words
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
        buckets = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 14
            for ngram in ngrams
        ]
        return (
            model.embeddings[buckets].astype(float).sum(axis=0)
            / max(len(buckets), 1)
            @ model.output
        )

    monkeypatch.setattr(language, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(language, "SLICE_BYTES", 5 * chunk_bytes)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "Äeklmn" * 50,
        generate_text(random.Random(0), 80, "aeklöü"),
    ]
    expected = pytest.approx(np.array(list(map(reference_logits, texts))), abs=1e-3)
    assert model.logits(string_array(texts)) == expected
    assert np.vstack([model.logits(string_array([text])) for text in texts]) == expected


def test_learns_language_with_long_texts_among_many_languages(spark):
    rng = random.Random(0)
    long_examples = [
        (0, generate_text(rng, 1000, LETTERS["south"]) * 85, "south") for _ in range(8)
    ]
    short_examples = [
        (0, generate_text(rng, 5, LETTERS["north"]), f"dialect {i}")
        for i in range(1100)
    ]
    trained_model = train_language_model(
        make_corpus(spark, long_examples + short_examples, "lang string")
    )
    assert len(trained_model.languages) == 1101
    assert (
        trained_model.languages[
            trained_model.logits(
                string_array([generate_text(rng, 50, LETTERS["south"])])
            ).argmax()
        ]
        == "south"
    )


def test_mini_batches_cover_all_rows_of_large_sample_each_epoch():
    batches = mini_batches(50_000, 16, 2, 300, np.random.default_rng(0))
    assert set(np.bincount(np.concatenate([batch for batch, _ in batches]))) == {2}
