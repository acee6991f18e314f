import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.samples import SampleSize, draw_sample
from spendloom.llm.spans import remove_spans
from spendloom.llm.words import ALPHANUMERIC, NOT_SPACE, SPANS_TYPE, Words, batch_slices
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, string_array
from tests.support import rows

TEXTS = st.lists(st.none() | st.text() | st.text("aB1 \n\x0b.é"), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_word_tokenization_matches_regex(texts):
    for word_bytes, pattern in (
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [
            re.findall(pattern, (text or "").encode().lower().decode())
            for text in texts
        ]
        words = Words.of(
            string_array(["sliced off", *texts])[1:], word_bytes, lower=True
        )
        codes, vocabulary = words.encoded()
        assert words.counts.tolist() == list(map(len, expected))
        assert vocabulary.take(codes).cast(pa.string()).to_pylist() == sum(expected, [])


def test_batch_slices_apply_size_limit_without_splitting_texts():
    assert list(batch_slices(string_array(["aaa", None, "bb", "c" * 50, "d"]), 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_spans_merge_within_a_text_but_not_across_texts():
    merged = Words.of(string_array(["a b c d e", "", "f g"])).merged_spans(
        np.array([5, 3, 0, 1]), np.array([6, 5, 1, 2])
    )
    span_bounds = [
        [tuple(span.values()) for span in spans] for spans in merged.to_pylist()
    ]
    assert span_bounds == [[(0, 2), (3, 5)], [], [(0, 1)]]


def test_remove_spans_preserves_bytes_outside_spans(spark):
    input_rows = [
        (1, " é  b\tc\nd e", [(2, 4), (1, 3)]),
        (2, "a b", [(0, 2)]),
        (3, None, None),
        (4, "a\n", []),
    ]
    cleaned_df = remove_spans(
        make_corpus(spark, input_rows, f"spans {SPANS_TYPE}"), "spans", NOT_SPACE
    )
    expected = [(1, " é   e", 5, 3), (2, "", 2, 2), (3, None, 0, 0), (4, "a\n", 1, 0)]
    assert rows(cleaned_df, "doc_id", "text", "n_words", "n_removed") == expected


def test_samples_respect_size_limits_regardless_of_partitioning(spark):
    input_rows = [
        (n, "copy" if n % 3 else f"text {n:05}", n % 2 or None) for n in range(3000)
    ] + [(0, "x" * 999, 1)]
    examples_df = make_corpus(spark, input_rows, "label int")
    byte_limited, labels = draw_sample(
        examples_df, SampleSize(rows=400, text_bytes=1000)
    )
    assert 990 < sum(map(len, byte_limited.to_pylist())) <= 1000 and set(labels) == {1}
    row_limited, _ = draw_sample(
        examples_df.repartition(7), SampleSize(rows=20, text_bytes=1000)
    )
    assert row_limited == byte_limited[:20] and len(byte_limited.unique()) == len(
        byte_limited
    )
