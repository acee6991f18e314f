import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.alignment import (
    COLUMNS,
    align_slice,
    align_tokens,
    count_links,
    add_link_stats,
)
from spendloom.llm.galloping import galloping_ranks
from spendloom.llm.queries import ALIGNED_TOKENIZERS, tokenizer_alignment
from spendloom.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, ByteMappedTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    assert_conflicting_columns_preserved,
    make_corpus,
    string_array,
    with_conflicting_columns,
)
from tests.llm.test_tokens import TEXTS, EDGE_CASE_FRAGMENTS
from tests.support import rows

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
SPECIAL_TEXTS = [
    "a<|endoftext|>b <s> c</s> <unk> <0x41>",
    "unfaithful▁ sign",
    " lead  trail ",
    "中文 ﬁn",
]


@cache
def ours():
    return tuple(map(ByteMappedTokenizer, ALIGNED_TOKENIZERS))


@cache
def libraries():
    path_a, path_b = (
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)
        for name in ALIGNED_TOKENIZERS
    )
    hf_tokenizer = tokenizers.Tokenizer.from_file(path_a)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, sentencepiece.SentencePieceProcessor(model_file=path_b)


def reference_tokens(text):
    """Return a mapping from end byte offset to token ID for each reference tokenizer."""
    hf_tokenizer, sp_tokenizer = libraries()
    encoded = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text or "")
    a = [
        bytes(
            ord(c) if ord(c) < 256 else NON_PRINTABLE_BYTES[ord(c) - 256] for c in token
        )
        for token in encoded.tokens
    ]
    b = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, sp_tokenizer.id_to_piece(ids_b))
    ]
    if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
        return {}, {}
    return dict(zip(accumulate(map(len, a)), encoded.ids)), dict(
        zip(accumulate(map(len, b)), ids_b)
    )


def plain_alignment(text, with_overlaps=True):
    a, b = token_maps = reference_tokens(text)
    groups = [([], [])]
    for end in sorted(a.keys() | b.keys()):
        for token_map, token_ids in zip(token_maps, groups[-1]):
            token_ids += [token_map[end]] if end in token_map else []
        groups += [([], [])] if end in a and end in b else []
    groups.pop()
    overlapping = (
        [
            i
            for i, (start_b, stop_b) in enumerate(pairwise([0, *b]))
            if start_b < stop_a and start_a < stop_b
        ]
        for start_a, stop_a in pairwise([0, *a] if with_overlaps else [])
    )
    return {
        "n_a": len(a),
        "n_b": len(b),
        "n_groups": len(groups),
        "ids_a": list(a.values()),
        "ids_b": list(b.values()),
        "group_sizes": [
            {"n_a": len(ids_a), "n_b": len(ids_b)} for ids_a, ids_b in groups
        ],
        "overlaps": [
            {"start": indices[0], "stop": indices[-1] + 1} for indices in overlapping
        ],
        "links": [{"id_a": a[end], "id_b": b[end]} for end in a if end in b],
        "groups": ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        ),
    }


@given(st.sets(st.integers(0, 3000), max_size=200), st.integers(1, 40))
def test_galloping_ranks_match_binary_search(values, stride):
    values = np.array(sorted(values), int)
    sorted_array = np.arange(0, 3050, stride)
    assert (
        galloping_ranks(values, sorted_array, np.zeros_like(values)).tolist()
        == np.searchsorted(sorted_array, values).tolist()
    )


@settings(deadline=None, database=None)
@given(TEXTS.filter(len))
@example([*SPECIAL_TEXTS, *EDGE_CASE_TEXTS[:-2]])
@example(
    [
        f"a{first}{second}{third}b"
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
        for third in ("", *" \n")
    ]
)
def test_all_columns_match_reference_alignment(texts):
    columns = [
        column.to_pylist()
        for column in align_slice(string_array(texts), *ours(), COLUMNS)
    ]
    assert [dict(zip(COLUMNS, values)) for values in zip(*columns)] == list(
        map(plain_alignment, texts)
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, *["unaligned ", " "] * 20]),
        min_size=10,
        max_size=60,
    ).map("".join)
)
@example("only its end has the unfaithful ▁ sign")
def test_chunked_alignment_of_long_text_matches_reference(text):
    assert all(tokenizer.splits_at_lone_spaces for tokenizer in ours())
    columns = align_slice(string_array([text]), *ours(), COLUMNS, part_bytes=8)
    assert {
        name: column[0].as_py() for name, column in zip(COLUMNS, columns)
    } == plain_alignment(text)


def test_align_tokens_returns_all_columns_for_edge_case_rows(spark):
    texts = [*SPECIAL_TEXTS, *EDGE_CASE_TEXTS[:-2]]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [*enumerate(texts), (None, "x"), (None, "x")]), *COLUMNS
    )
    aligned = align_tokens(
        documents_df, *map(ByteMappedTokenizer, ALIGNED_TOKENIZERS), slice_bytes=16
    ).toArrow()
    assert aligned.sort_by("doc_id").drop("doc_id").to_pylist() == list(
        map(plain_alignment, [*texts, "x", "x"])
    )


def test_links_tied_for_top_count_per_id_b_are_all_marked_best(spark):
    link_rows = [
        (1, [(1, 7), (2, 7), (3, 7)]),
        (1, [(1, 7), (2, 7), (3, 8)]),
        (None, []),
    ]
    aligned_df = spark.createDataFrame(
        link_rows, f"doc_id bigint, links {COLUMNS['links']}"
    )
    assert rows(count_links(aligned_df)) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    stats_df = add_link_stats(with_conflicting_columns(aligned_df, "n_best", "number"))
    assert_conflicting_columns_preserved(stats_df)
    assert rows(stats_df, "doc_id", "n_links", "n_best", "count_sum") == [
        (None, 0, 0, 0),
        (1, 3, 2, 5),
        (1, 3, 3, 5),
    ]


def test_sample_corpus_matches_reference_alignment(spark, warehouse):
    documents = query_corpus(
        warehouse, "SELECT doc_id, text FROM documents"
    ).to_pylist()
    alignments = {
        row["doc_id"]: plain_alignment(row["text"], with_overlaps=False)
        for row in documents
    }
    links = {
        doc_id: [tuple(link.values()) for link in alignment["links"]]
        for doc_id, alignment in alignments.items()
    }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = {id_b: count for (_, id_b), count in reversed(counts.most_common())}
    assert rows(tokenizer_alignment(spark, warehouse)) == sorted(
        (
            *(
                doc_id,
                alignment["n_a"],
                alignment["n_b"],
                alignment["n_groups"],
                len(links[doc_id]),
            ),
            sum(counts[link] == max_counts[link[1]] for link in links[doc_id]),
            sum(counts[link] for link in links[doc_id]),
            alignment["groups"] and sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc_id, alignment in alignments.items()
    )
