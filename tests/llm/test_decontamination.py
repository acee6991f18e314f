import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.decontamination import find_benchmark_spans, remove_benchmark_spans
from spendloom.llm.fm_index import FmIndex, suffix_array
from spendloom.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_specification,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, rows

ITEM_SCHEMA = "item_id bigint, text string"
LIMITS = [
    {},
    {"shard_bytes": 200, "block_bytes": 150},
    {"block_bytes": 150, "resident_bytes": 200},
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
@example([1] * 63, [[1], [1, 1]])
def test_fm_index_locates_all_occurrences(text, patterns):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )

    patterns = [pattern for pattern in patterns if set(pattern) <= set(text)]
    index = FmIndex(np.array(text, int), sample_every=5)
    offsets = lengths_to_offsets(list(map(len, patterns)))
    for pattern, first_row, count in zip(
        patterns, *index.search(np.array(sum(patterns, [])), offsets[:-1], offsets[1:])
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids |= {str(item_id)} - {"None"}
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("limits", LIMITS)
def test_spans_match_brute_force_for_any_shard_and_block_size(spark, limits):
    rng = random.Random(0)

    def generate_random_text(max_words):
        words = rng.choices("aAbcé", k=rng.randint(2, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n_"]) for word in words)

    items = [
        *((n, generate_random_text(12)) for n in range(12)),
        (2, "ONE one"),
        (None, "456"),
        (20, None),
        (21, "..."),
        (22, "été"),
    ]
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_random_text(60) for _ in range(40))]),
        (None, "one, one"),
        (4, "One ONE one"),
    ]
    input_df = with_conflicting_columns(
        make_corpus(spark, documents), "n_words", "hit_spans", "item_ids"
    )
    annotated_df = find_benchmark_spans(
        input_df, make_df(spark, ITEM_SCHEMA, items * 2), window=4, **limits
    )
    assert_conflicting_columns_preserved(annotated_df)
    actual = [
        (
            row.doc_id,
            row.n_words,
            [position for span in row.hit_spans for position in range(*span)],
            row.item_ids,
        )
        for row in annotated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in documents
    )


def test_removes_spans_without_matching_across_documents(spark):
    texts = ["Keep this. What IS two, plus two? And this", "what is", "two", None]
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(7, "what is two plus two")])
    cleaned_df = remove_benchmark_spans(
        make_corpus(spark, enumerate(texts, start=1)).coalesce(1),
        benchmark_df,
        window=3,
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        (1, "Keep this. ? And this"),
        (2, "what is"),
        (3, "two"),
        (4, None),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 16, "block_bytes": 5}, {"resident_bytes": 12}]
)
def test_removes_nested_benchmark_items(spark, limits, capsys):
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, [(1, "a b c"), (2, "d e f"), (3, "g h i")]
    )
    documents_df = make_corpus(spark, [(1, "x a d e g h i f b c y"), (2, "a b d c")])
    cleaned_df = find_benchmark_spans(documents_df, benchmark_df, cut=True, **limits)
    assert rows(cleaned_df, "text", "n_removed", "item_ids") == [
        ("a b d c", 0, []),
        ("x  y", 9, ["1", "2", "3"]),
    ]
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and ("FileScan" in plan) == (
        "resident_bytes" in limits
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_benchmark_spans(
            make_corpus(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    unmatched_df = find_benchmark_spans(
        make_corpus(spark, [(1, "a b")]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert rows(unmatched_df, "n_words", "hit_spans", "item_ids") == [(2, [], [])]


def test_report_matches_specification_without_shuffle(spark, warehouse, capsys):
    report_df = benchmark_contamination(spark, warehouse)
    report_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_specification(report_df, warehouse, "benchmark_contamination")
