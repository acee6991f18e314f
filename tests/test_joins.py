"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendloom.operators import bloom, joins
from spendloom.operators.aliases import (
    flag_canonical_names,
    normalize_names,
    normalize_names_once,
)
from spendloom.operators.bloom import BloomFilter
from spendloom.operators.joins import fan_out, skew_join_all, lookup
from spendloom.operators.skew import collect_top_keys
from spendloom.plans.staging.sourcing import stage_sourcing
from tests.support import alias, make_df, rows, settings, count_shuffled_rows


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(joins, "FEW_MATCHES", 2)
    monkeypatch.setattr(joins, "SMALLEST_TILE", 1)


def count_rows_per_partition(df):
    return [
        count for (count,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]


def make_skewed_df(spark, num_rows, value_col, keys=40):
    """Build a DataFrame where a third of the rows are duplicates with key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % keys)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), F.when(row_id % 3 != 0, row_id).alias(value_col)
    )


def reference_join(left, right, how, null_safe):
    left_key, right_key = F.col("key"), F.col("other")
    return left.join(
        right.withColumnRenamed("key", "other"),
        left_key.eqNullSafe(right_key) if null_safe else left_key == right_key,
        how,
    )


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", True), ("inner", False), ("left_semi", True), ("left_anti", False)],
)
def test_lookup_matches_plain_join(spark, as_if_large, how, null_safe):
    left = make_skewed_df(spark, 600, "left")
    right = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "a"), (2, "b"), (None, "c"), (99, "d")],
    )
    expected = reference_join(left, right, how, null_safe).drop("other")
    assert rows(lookup(left, right, ["key"], how, null_safe=null_safe)) == rows(
        expected
    )


@pytest.mark.parametrize("left_size, right_size", [(150, 90), (3, 600), (600, 0)])
@pytest.mark.parametrize(
    "how, null_safe", [("left", False), ("left", True), ("inner", False)]
)
def test_fan_out_matches_plain_join(
    spark, as_if_large, tiny_tiles, left_size, right_size, how, null_safe
):
    left = make_skewed_df(spark, left_size, "left")
    right = make_skewed_df(spark, right_size, "right", keys=25)
    expected = reference_join(left, right, how, null_safe).drop("other")
    assert rows(fan_out(left, right, ["key"], how, null_safe=null_safe)) == rows(
        expected
    )


@pytest.mark.parametrize(
    "sizes, how, null_safe",
    [
        ((60, 45, 30), "left", True),
        ((3, 90, 90), "inner", False),
        ((90, 0, 45), "left", False),
    ],
)
def test_skew_join_all_matches_chained_plain_joins(
    spark, as_if_large, tiny_tiles, sizes, how, null_safe
):
    expected, *tables = dfs = [
        make_skewed_df(spark, size, f"side_{n}", keys=40 - 9 * n)
        for n, size in enumerate(sizes)
    ]
    for table in tables:
        expected = reference_join(expected, table, how, null_safe).drop("other")
    assert rows(
        skew_join_all(dfs[0], tables, ["key"], how, null_safe=null_safe)
    ) == rows(expected)


@pytest.mark.parametrize(
    "details, aliases, summaries, contacts",
    [(10, 0, 1000, 1000), (10, 1000, 1000, 0), (2, 50, 60, 60)],
)
def test_hot_project_is_distributed_by_combined_join_cardinality(
    spark, details, aliases, summaries, contacts
):
    tables = {
        "s2c_detail": [{"orig_supplier_name": "A"}] * details,
        "supplier_aliases": [alias("A", "Acme")] * aliases,
        "s2c_summary": [{}] * summaries,
        "s2c_contact": [{}] * contacts,
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = count_rows_per_partition(
            stage_sourcing(
                **{name: make_df(spark, name, table) for name, table in tables.items()}
            )
        )
    assert sum(partition_sizes) == details * max(aliases, 1) * summaries * max(
        contacts, 1
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize(
    "max_words, passing", [(bloom.MAX_WORDS, 0.01), (20_000 // 16, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_words, passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    names = spark.range(120_000).selectExpr(
        "id < 20000 AS is_member", "'name ' || nullif(id, 0) AS name"
    )
    bloom_filter = BloomFilter(names.filter("is_member"), ["name"], 20_000)
    positives, negatives = (
        dict(rows(df.groupBy("is_member").count())) for df in bloom_filter.split(names)
    )
    assert bloom_filter.pages.count() <= max_words // bloom.PAGE_WORDS + 1
    assert positives[True] == 20_000 and positives[False] < passing * 100_000
    assert negatives == {False: 100_000 - positives[False]}


@pytest.mark.parametrize("how, null_safe", [("left", True), ("inner", False)])
def test_bloom_filtered_join_matches_plain_join(
    spark, as_if_large, tiny_tiles, how, null_safe
):
    left = make_skewed_df(spark, 150, "left")
    right = make_skewed_df(spark, 90, "right", keys=25)
    expected = reference_join(left, right, how, null_safe).drop("other")
    assert rows(
        fan_out(left, right, ["key"], how, null_safe=null_safe, sieve=True)
    ) == rows(expected)


def test_suppliers_without_an_alias_are_not_shuffled_by_name(spark, as_if_large):
    tables = {
        "s2c_detail": [
            {"projectid": "1", "orig_supplier_name": f"name {number}"}
            for number in range(5000)
        ],
        "supplier_aliases": [alias(f"name {number}", "Acme") for number in range(500)],
        "s2c_summary": [{"projectid": "1"}],
        "s2c_contact": [{"projectid": "1"}],
    }
    staged = stage_sourcing(
        **{name: make_df(spark, name, table) for name, table in tables.items()}
    )
    assert Counter(name == "Acme" for (name,) in rows(staged, "supplier_name")) == {
        True: 500,
        False: 4500,
    }
    assert 500 <= count_shuffled_rows(staged, "coalesce(supplier_name") < 600


def test_wide_rows_are_not_broadcast_despite_small_compressed_size(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5 << 20)
    spark.range(1000).selectExpr(
        "id AS key", "repeat('x', 10000) AS name"
    ).write.parquet(f"{tmp_path}/wide")
    fan_out(
        spark.range(200_000).toDF("key"),
        spark.read.parquet(f"{tmp_path}/wide"),
        ["key"],
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "join, hot_side", [(lookup, "left"), (fan_out, "left"), (fan_out, "right")]
)
def test_hot_key_is_split_across_partitions(
    spark, as_if_large, tiny_tiles, join, hot_side
):
    skewed_df = make_skewed_df(spark, 30_000, "hot", keys=500)
    uniform_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, scaled_down_conf):
        skewed_df = skewed_df.withColumn(
            "payload", F.xxhash64(F.monotonically_increasing_id())
        )
        joined = (
            join(skewed_df, uniform_df, ["key"])
            if hot_side == "left"
            else join(uniform_df, skewed_df, ["key"])
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(
                joined.select(F.spark_partition_id(), "payload")
            )
        ).values()
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_collect_top_keys_reports_only_hot_keys(spark):
    assert collect_top_keys(spark.range(1_000_000), ["id"], 1) == ({}, 1_000_000)
    hot_key_counts, _ = collect_top_keys(
        make_skewed_df(spark, 600_000, "value", keys=10**9), ["key"], 5
    )
    assert list(hot_key_counts.values()) == pytest.approx([200_000, 100_000], rel=0.01)


def test_cartesian_product_of_small_tables_is_distributed_across_partitions(spark):
    null_keys_df = spark.range(3000, numPartitions=1).selectExpr("string(NULL) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = count_rows_per_partition(
            fan_out(null_keys_df, null_keys_df, ["key"], null_safe=True)
        )
    assert sum(partition_sizes) == 9_000_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_millions_of_rows_are_not_broadcast_despite_small_file_size(
    spark, tmp_path, capsys
):
    spark.range(3_000_000).selectExpr(
        "id DIV 10000 AS key", "'name' AS name"
    ).write.parquet(f"{tmp_path}/repeats")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        fan_out(
            spark.range(200_000).toDF("key"),
            spark.read.parquet(f"{tmp_path}/repeats"),
            ["key"],
        ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_salted_join_is_correct_after_shuffle_output_loss(
    spark, as_if_large, tiny_tiles
):
    """Unregister half of the map outputs to simulate executor loss, forcing those rows' salts to be recomputed."""
    left = make_skewed_df(spark, 300, "left").repartition(6)
    right = make_skewed_df(spark, 60, "right")
    joined = fan_out(left, right, ["key"])
    rows_before = rows(joined)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )[-3:]
    output_counts = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }
    for shuffle_id, count in output_counts.items():
        for map_index in range(0, count, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) < count
    assert (
        rows(joined)
        == rows_before
        == rows(reference_join(left, right, "left", False).drop("other"))
    )


def test_aliases_match_exactly_and_are_not_transitive(spark):
    pairs = [
        ("ACME", "Acme"),
        ("Acme", "Apex"),
        ("BW", "Bolt"),
        ("BW", "Blue"),
        ("x", None),
        (None, "Ghost"),
    ]
    aliases = make_df(spark, "supplier_aliases", [alias(*pair) for pair in pairs])
    raw_df = make_df(
        spark,
        "name string",
        [("ACME",), ("acme",), ("BW",), ("x",), ("Ghost",), (None,)],
    )

    all_matches_df = flag_canonical_names(
        normalize_names(raw_df, aliases, "name"), aliases, "name"
    )
    canonical_rows = [("Acme", True), ("Blue", True), ("Bolt", True)]
    assert rows(all_matches_df) == [
        (None, False),
        *canonical_rows,
        ("Ghost", False),
        ("acme", False),
        ("x", False),
    ]
    single_match_df = normalize_names_once(raw_df, aliases, "name")
    assert [name for (name,) in rows(single_match_df)] == [
        None,
        "Acme",
        "Blue",
        "Ghost",
        "acme",
        "x",
    ]
