"""Near-duplicate groups by SimHash (Charikar, 2002): texts that share most shingles differ in few fingerprint bits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendloom.llm.arrays import lengths_to_offsets, segment_sums
from spendloom.llm.frames import row_hash, nest_columns, unnest_columns
from spendloom.llm.hamming_join import spanning_links
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import NOT_SPACE, SLICE_BYTES, Words, iter_text_chunks
from spendloom.operators.graph import connected_components
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import top_n_per_group
from spendloom.sources.workspace import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS, part_bytes: int = SLICE_BYTES
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace, A to Z are lowercased, and a shingle's words are joined by single spaces.
    A single long text is processed in chunks of about ``part_bytes``, which doesn't change its fingerprint.
    """
    bit_counts = np.zeros((64, len(texts)), np.int64)
    n_shingles = np.zeros(len(texts), np.int64)
    for chunk_index, (chunk, _) in enumerate(
        iter_text_chunks(texts, NOT_SPACE, part_bytes, overlap=shingle_words - 1)
    ):
        words = Words.of(chunk, lower=True)
        if chunk_index and len(words) < shingle_words:
            break  # A partial shingle only counts if it is the entire text.
        hashes, shingle_counts = _shingle_hashes(words, shingle_words)
        n_shingles = n_shingles + shingle_counts
        offsets = lengths_to_offsets(shingle_counts)
        # Each pass counts two bit positions, one in each half of a 64-bit sum.
        for bit in range(32):
            bit_counts[bit::32] += (
                segment_sums(hashes >> bit & (1 << 32 | 1), offsets)
                .view(np.uint32)
                .reshape(-1, 2)
                .T
            )
    return np.packbits(bit_counts.T > n_shingles[:, None] // 2, bitorder="little").view(
        np.int64
    )


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    data, word_offsets = words.single_spaced()
    starts, stops, shingle_counts = words.shingles(shingle_words)
    buffer = data.tobytes()
    byte_ranges = zip(
        memoryview(word_offsets[starts]), memoryview(word_offsets[stops] - 1)
    )
    hashes = (xxh64_intdigest(buffer[start:stop], SEED) for start, stop in byte_ranges)
    return np.fromiter(hashes, np.uint64, len(starts)), shingle_counts


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, text_hash, fingerprint, component_id, is_first`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. ``is_first`` marks the document with that id, with ties broken by the smallest text hash.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint 0 and are linked like any
    other. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if all of a group's ids
    are. Empty input returns no rows. Long texts are hashed in chunks, without skipping any shingles.
    """
    fingerprints = with_text_columns(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
        ["text"],
        "fingerprint bigint",
        lambda texts: [compute_fingerprints(texts, shingle_words)],
    )
    fingerprints = materialize(fingerprints.drop("text"))

    # Deduplicate so that later stages see one row per fingerprint, however many documents share it.
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(spanning_links(distinct_fingerprints, max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct_fingerprints.join(components, "fingerprint"))
    representatives = members.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    member_labels = lookup(members.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    labels = distinct_fingerprints.join(member_labels, "fingerprint", "left")

    min_key = F.coalesce("group_first", "first")
    return lookup(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns,
        min_key["doc_id"].alias("component_id"),
        (sort_key == min_key).alias("is_first")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the first document in each of the :func:`near_duplicate_groups`, with all its columns."""
    representatives = near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_first")
    representative_keys = representatives.select(
        F.concat_ws(" ", "text_hash", "doc_id").alias("identity")
    ).distinct()
    # The window and the join need the same partitioning, so the texts are shuffled once.
    join_key = F.concat_ws(" ", F.xxhash64("text"), "doc_id")
    digest = row_hash(documents)
    deduped = top_n_per_group(
        nest_columns(documents, identity=join_key, content=digest),
        ["identity"],
        ["content"],
        1,
    )
    return unnest_columns(deduped.join(representative_keys, "identity", "left_semi"))
