import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from spendloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from spendloom.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    assert_conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.llm.test_tokens import both_encoders
from tests.support import make_df, sort_rows, rows


def count_contiguous_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (sequence_id, offset, length or 0) for sequence_id, offset, length in placements
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def expected_pieces(documents, capacity):
    for doc_id, text in documents:
        ids = np.array([*both_encoders(PACKING_TOKENIZER)[1](text or ""), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_match_brute_force_pair_search(lengths):
    unpacked, expected = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= 30:
                current_bin.append(unpacked.pop(unpacked.index(length)))
        candidate_pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= 30 - sum(current_bin[:-1])
        ]
        if len(current_bin) > 1 and candidate_pairs:
            best_pair = max(candidate_pairs, key=lambda pair: (sum(pair), pair[1]))
            smallest, current_bin[-1:] = current_bin[-1], [
                unpacked.pop(unpacked.index(length)) for length in best_pair
            ]
            unpacked = sorted([*unpacked, smallest], reverse=True)
        expected.append(sorted(current_bin))
    bins, _ = best_two_fit(np.array(lengths, int), 30)
    assert [
        sorted(np.array(lengths)[bins == bin_id]) for bin_id in range(len(set(bins)))
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=60))
def test_items_are_packed_without_overlap(lengths):
    bins, offsets = best_two_fit(np.array(lengths, int), 30)
    assert (
        count_contiguous_sequences(zip(bins, offsets, lengths), 30)
        <= 2 * sum(lengths) // 30 + 1
    )


def test_swapping_smallest_item_for_pair_uses_fewer_bins_than_greedy():
    bins, _ = best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)
    assert bins.tolist() == [0, 1, 0, 0, 1, 1]


def test_raises_when_item_exceeds_capacity():
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_two_fit(np.array([11]), 10)


def test_multi_pool_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    input_rows = [
        (n, min(int(rng.lognormvariate(4, 1)), 500)) if n % 3 else (0, 70)
        for n in range(3000)
    ]
    input_rows.append((None, None))
    pieces_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, length int", input_rows), "offset"
    )
    packed_df = pack_pieces(pieces_df, 500, pool_size=700)
    assert_conflicting_columns_preserved(packed_df)
    assert rows(packed_df, "doc_id", "length") == sort_rows(input_rows)
    min_sequences = sum(length or 0 for _, length in input_rows) / 500
    assert (
        count_contiguous_sequences(
            rows(packed_df, "sequence_id", "offset", "length"), 500
        )
        < 1.02 * min_sequences
    )
    assert rows(pack_pieces(pieces_df.repartition(5), 500, pool_size=700)) == rows(
        packed_df
    )


def test_token_ids_round_trip_through_sequences_for_edge_case_documents(spark):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]),
        (None, "twice"),
        (None, "twice"),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_corpus(spark, documents), "pieces"),
        Tokenizer(PACKING_TOKENIZER),
        64,
        1,
    )
    expected = list(expected_pieces(documents, 64))
    assert rows(pieces_df) == sort_rows(expected)
    recovered = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * stop]))
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sort_rows(recovered) == sort_rows(
        (piece[0], piece[-1]) for piece in expected
    )


def test_sample_corpus_sequence_count_is_near_optimal(spark, as_if_large, warehouse):
    packed = packed_pieces(spark, warehouse).toArrow()
    documents = rows(query_corpus(warehouse, "SELECT doc_id, text FROM documents"))
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(documents, 4096)
    ]
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    min_sequences = -(-sum(piece[3] for piece in expected) // 4096)
    assert (
        count_contiguous_sequences(
            rows(packed, "sequence_id", "offset", "length"), 4096
        )
        <= min_sequences + 1
    )


def test_empty_table_produces_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                make_corpus(spark, []), Tokenizer(PACKING_TOKENIZER), 8, 1
            ),
            8,
        ).collect()
        == []
    )


def test_merges_partial_sequences_across_pools(spark):
    # Each pool of six or seven pieces produces one full sequence and one partial sequence.
    pieces_df = spark.range(60, numPartitions=2).selectExpr("id", "2L AS length")
    packed_df = pack_pieces(pieces_df, capacity=10, pool_size=7)
    assert (
        count_contiguous_sequences(
            rows(packed_df, "sequence_id", "offset", "length"), 10
        )
        == 12
    )
