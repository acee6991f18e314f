import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm.anchors import segments
from spendloom.llm.queries import repeated_passages
from spendloom.llm.relative_lz import ReferenceBlock, uncovered_windows
from spendloom.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    assert_matches_specification,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows, count_shuffled_rows

WORDS = st.lists(st.sampled_from("aab"), max_size=60)


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def covered_positions(words, predicate, size):
    return {
        start + offset
        for start, window in enumerate(windows(words, size))
        if predicate(window)
        for offset in range(size)
    }


@settings(max_examples=300, deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 8))
def test_shared_spans_cover_exactly_the_shared_windows(block, passage, size):
    spans = ReferenceBlock(block).shared_spans(passage, size)
    expected = covered_positions(
        passage, lambda window: window in windows(block, size), size
    )
    assert {pos for span in spans for pos in range(*span)} == expected
    unmatched_starts = [
        start
        for start, window in enumerate(windows(passage, size))
        if window not in windows(block, size)
    ]
    uncovered_spans = uncovered_windows(spans, len(passage), size)
    assert [
        start
        for span_start, span_end in uncovered_spans
        for start in range(span_start, span_end - size + 1)
    ] == unmatched_starts


def test_finds_window_crossing_greedy_factor_boundary():
    block = ReferenceBlock("x a b - a b c d".split())
    passage = "x a b c d ?".split()
    assert block.factors(passage) == [(0, 3), (3, 5)]
    assert block.shared_spans(passage, 4) == [(1, 5)]


@settings(deadline=None, database=None)
@given(st.lists(WORDS, max_size=4), st.integers(1, 12))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(texts, size):
    anchor_by_window = {}
    for words, text_segments in zip(
        texts,
        segments(string_array(map(" ".join, texts)), size).to_pylist(),
        strict=True,
    ):
        window_anchors = [
            (segment["start"] + offset, segment["anchor"])
            for segment in text_segments
            for offset in range(segment["length"] - size + 1)
        ]
        assert [start for start, _ in window_anchors] == list(
            range(len(words) - size + 1)
        )
        assert all(segment["length"] < 2 * size for segment in text_segments)
        assert all(
            anchor_by_window.setdefault(tuple(words[start : start + size]), anchor)
            == anchor
            for start, anchor in window_anchors
        )


def generate_overlapping_corpus(size):
    """Generate documents that copy passages from each other, some with edits. One passage is added to a third of them."""
    rng = random.Random(size)
    common_passage = generate_text(rng, size + 10).split()
    word_lists = [generate_text(rng, 900).split()]
    for i in range(90):
        words = (
            [*rng.choices("ab", k=3), *common_passage, *rng.choices("ab", k=3)]
            if i % 3 == 0
            else []
        )
        for _ in range(3):
            source = rng.choice(word_lists)
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([size - 1, size, 6 * size])
            ] + rng.choices("abc", k=4)
        word_lists.append(words * rng.choice([1, 1, 2]))
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-50, 500), len(texts))
    return [
        *zip(ids, texts),
        *zip(ids[:5], texts),
        *zip(ids[6:9], texts),
        (None, texts[0]),
        (999, texts[0]),
    ]


@pytest.mark.parametrize("size, block_words", [(50, 256), (6, 10)])
def test_passage_removal_matches_brute_force(spark, as_if_large, size, block_words):
    documents = [
        (doc_id, text, (text or "").encode().split())
        for doc_id, text in generate_overlapping_corpus(size)
    ]
    min_doc_ids = {}
    for doc_id, _, words in sorted(
        (row for row in documents if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(windows(words, size), doc_id)
    expected = []
    for doc_id, _, words in documents:
        removed_positions = covered_positions(
            words,
            lambda window: doc_id is not None and min_doc_ids[window] < doc_id,
            size,
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )

    input_df = with_conflicting_columns(
        make_corpus(spark, (row[:2] for row in documents)), "n_words", "removed_spans"
    )
    cleaned_rows = remove_repeated_passages(input_df, size, block_words).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in cleaned_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {(row.doc_id, row.text) for row in cleaned_rows if not row.n_removed} <= {
        row[:2] for row in documents
    }
    assert {row[name] for row in cleaned_rows for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


@pytest.mark.parametrize("documents", [[], [(1, None), (2, ""), (3, " ")]])
def test_blank_documents_get_empty_string_digest(spark, tmp_path, documents):
    make_corpus(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    actual = [
        (*row[:3], row[3][:8]) for row in rows(repeated_passages(spark, str(tmp_path)))
    ]
    assert actual == [(doc_id, 0, 0, "e3b0c442") for doc_id, _ in documents]


def test_report_matches_specification_and_shuffles_only_modified_texts(
    spark, as_if_large, warehouse
):
    report_df = repeated_passages(spark, warehouse)
    assert_matches_specification(report_df, warehouse, "repeated_passages")
    removed_counts = [count for (count,) in rows(report_df, "n_removed")]
    extra_shuffled_rows = count_shuffled_rows(report_df, "coalesce(text_hash") - sum(
        count > 0 for count in removed_counts
    )
    assert 0 <= extra_shuffled_rows < 0.02 * len(removed_counts)
