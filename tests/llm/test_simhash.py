import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendloom.llm.hamming_join import spanning_links
from spendloom.llm.queries import simhash_groups
from spendloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from spendloom.llm.tries import Tries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(max_distance):
    """Generate pairs at and just above the Hamming distance threshold, a dense cluster, a chain and boundary values."""
    rng = random.Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [rng.getrandbits(64) for _ in range(120)]
    chain = [0]
    for _ in range(15):
        chain.append(flip_bits(chain[-1], max_distance))
    dense_cluster = [flip_bits(2**64 - 1, max_distance + 1) for _ in range(100)]
    neighbours = [
        flip_bits(value, max_distance + i % 2)
        for i, value in enumerate(seeds + dense_cluster)
    ]
    return sorted({*seeds, *neighbours, *dense_cluster, *chain, 2**63, 2**64 - 1})


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tc\n\nd e",
        *(generate_text(rng, size) for size in range(1, 12)),
    ]
    assert compute_fingerprints(string_array(texts)).view(np.uint64).tolist() == list(
        map(simhash, texts)
    )
    assert (
        compute_fingerprints(string_array(["Été  B"]))[0]
        == spark.range(1).select(F.xxhash64(F.lit("Été b"))).first()[0]
    )


@pytest.mark.parametrize("part_bytes", [1, 6, 50])
def test_fingerprint_is_independent_of_chunk_size(part_bytes):
    rng, padding = random.Random(0), " " * 80
    texts = [
        None,
        padding,
        f"{padding}a{padding}B{padding}",
        "x" * 200,
        "été ÉTÉ " * 9,
        *(generate_text(rng, n) for n in range(1, 25)),
    ]
    chunked = [
        compute_fingerprints(string_array([text]), part_bytes=part_bytes)
        .view(np.uint64)
        .item()
        for text in texts
    ]
    assert chunked == list(map(simhash, texts))


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_trie_traversal_finds_each_pair_within_distance_once(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    root = np.array([0])
    trie = Tries(np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)]))
    pair_batches = trie.close_leaves(root, root, np.full(65, distance))
    actual = [
        (fingerprints[min(pair)], fingerprints[max(pair)])
        for a, b in pair_batches
        for pair in zip(a, b)
    ]
    assert sorted(actual) == brute_force_hamming_pairs(fingerprints, distance)


@pytest.mark.parametrize("distance, capacity", [(4, None), (4, 30), (0, None)])
def test_connected_components_match_brute_force_regardless_of_partitioning(
    spark, distance, capacity
):
    fingerprints = generate_clustered_fingerprints(distance)
    signed_df = make_df(
        spark,
        "fingerprint bigint",
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(spanning_links(signed_df, distance, capacity))
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, as_if_large, warehouse):
    fingerprints = {
        doc_id: simhash(text)
        for doc_id, text in rows(
            query_corpus(warehouse, "SELECT doc_id, text FROM documents")
        )
    }
    components = reference_components(
        fingerprints.values(), brute_force_hamming_pairs(fingerprints.values(), 4)
    )
    min_doc_ids = {
        components[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert len(min_doc_ids) < len(components) < len(fingerprints)
    assert rows(simhash_groups(spark, warehouse)) == expected


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 20_000)
    short_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    expected = [(None, null_id_text), (1, None), (3, long_text), (3, short_text)]
    duplicates = [
        (2, ""),
        (9, " \n"),
        (4, long_text.upper()),
        (5, f"{long_text} more"),
        (None, short_text),
    ]
    input_df = with_conflicting_columns(
        make_corpus(spark, duplicates + expected * 2), "fingerprint", "position"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
