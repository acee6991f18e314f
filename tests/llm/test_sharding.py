import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendloom.llm.prefix_sums import with_prefix_sums
from spendloom.llm.queries import balanced_shards
from spendloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    assert_conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, rows, settings


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in sorted(assignments):
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and set(slots_by_shard) <= set(range(num_shards))
    max_row_size = max(size for _, _, size in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / num_shards) <= max_row_size
        for shard in range(num_shards)
    )


def test_shards_are_split_by_cumulative_size(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    input_rows = sort_rows(
        [
            (None, 5),
            (1, None),
            *[(2, 7)] * 300,
            *((n, rng.randrange(60)) for n in range(3, 600)),
        ]
    )
    input_df = with_conflicting_columns(
        make_df(spark, "n int, bytes int", input_rows), "shard", "slot"
    ).repartition(5)
    sharded_df = assign_shards(input_df, 7, F.col("bytes"), ["n"])
    assert_conflicting_columns_preserved(sharded_df)

    end_offsets = list(accumulate(size or 0 for _, size in input_rows))
    expected = [
        (min(int((end - (size or 0) / 2) * 7 / end_offsets[-1]), 6), n)
        for (n, size), end in zip(input_rows, end_offsets)
    ]
    assignments = rows(sharded_df, "shard", "slot", "bytes", "n")
    assert [(shard, n) for shard, _, _, n in assignments] == expected
    assert_balanced_and_contiguous(
        [(shard, slot, size or 0) for shard, slot, size, _ in assignments], 7
    )

    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["n"].to_pylist()] == [
        n for n, _ in input_rows
    ]


def test_only_oversized_groups_are_split_across_shards(spark):
    input_rows = [*((n // 4, 10) for n in range(800)), (300, 40), *[(None, 10)] * 400]
    sharded_df = assign_shards(
        make_df(spark, "team int, bytes int", input_rows),
        9,
        F.col("bytes"),
        ["bytes"],
        F.col("team"),
    )
    shards_per_team = Counter(
        team for team, _ in set(rows(sharded_df, "team", "shard"))
    )
    assert [team for team, num_shards in shards_per_team.items() if num_shards > 1] == [
        None
    ]
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot", "bytes"), 9)


@pytest.mark.parametrize("shards", [40, 700])
def test_group_assignment_matches_sequential_reference(spark, shards):
    rng = random.Random(shards)
    group_row_counts = [rng.choice([1, 2, 3, 5, 60]) for _ in range(300)]
    input_rows = sort_rows(
        (team, rng.choice([0, 1, 2, 3, 9]))
        for team, n in enumerate(group_row_counts)
        for _ in range(n)
    )
    total_size = sum(size for _, size in input_rows)
    start = 0
    expected = []
    for team, group in groupby(input_rows, lambda row: row[0]):
        sizes = [size for _, size in group]
        for size, end in zip(sizes, accumulate(sizes)):
            midpoint = start + (sum(sizes) / 2 if sum(sizes) <= 9 else end - size / 2)
            expected.append(
                (team, size, min(int(midpoint * shards / total_size), shards - 1))
            )
        start += sum(sizes)
    input_df = make_df(spark, "team int, bytes int", input_rows)
    assert (
        rows(
            assign_shards(
                input_df, shards, F.col("bytes"), ["bytes"], F.col("team")
            ).drop("slot")
        )
        == expected
    )


def test_prefix_sums_accumulate_across_batches_and_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        prefix_sums_df = with_prefix_sums(spark.range(200).repartition(3), ["id"], "id")
    assert rows(prefix_sums_df, "id", "rows_before", "size_before") == [
        (n, n, sum(range(n))) for n in range(200)
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_every_document_gets_size_checksum_and_shard(spark, warehouse, tmp_path, odd):
    sample_documents = rows(
        query_corpus(warehouse, "SELECT doc_id, text FROM documents")
    )
    documents = (
        [*enumerate(EDGE_CASE_TEXTS), (None, None)] * 2 if odd else sample_documents
    )
    make_corpus(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = balanced_shards(spark, str(tmp_path)).toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    )
    assert (
        rows(assignments, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(rows(assignments, "shard", "slot", "size"), 24)


def test_empty_table_has_no_shards(spark):
    assert (
        assign_shards(make_corpus(spark, []), 3, F.length("text"), ["doc_id"]).collect()
        == []
    )
