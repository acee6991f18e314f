"""Skew-resistant operators match their naive reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendloom.operators import overlap
from spendloom.operators.distinct import partial_distinct_counts
from spendloom.operators.ordered import with_previous, with_running_sums
from spendloom.operators.quantiles import exact_quantiles
from spendloom.operators.repeat import repeat_rows
from spendloom.operators.sampling import stratified_sample
from tests.support import make_df, rows, settings


@pytest.fixture
def readings(spark, as_if_large):
    """Yield a skewed DataFrame with long runs of nulls and one group that spans many range partitions."""
    rng = random.Random(0)
    groups = ["big"] * 7 + ["a", "z", None]
    data = [
        (rng.choice(groups), n, None if 60 < n < 220 else rng.choice([None, n]))
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield make_df(spark, "team string, n int, value bigint", data)


def test_running_sums_match_window_function(readings):
    expected = readings.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy("team").orderBy(F.desc("n")))
    )
    assert rows(
        with_running_sums(readings, ["team"], [F.desc("n")], {"so_far": F.col("value")})
    ) == rows(expected)


def test_previous_values_match_window_function(readings):
    window = (
        Window.partitionBy("team")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = readings.withColumn(
        "previous", F.last("value", ignorenulls=True).over(window)
    )
    assert rows(
        with_previous(readings, ["team"], ["n"], "previous", F.col("value"))
    ) == rows(expected)


def test_quantiles_match_numpy(spark, at_both_sizes):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 1000) for _ in range(402)],
        "one bin": [1 + rng.random() / 1e6 for _ in range(100)],
        "copies": [5.0] * 50 + [-0.0, 0.0, 7.0],
        None: [3.0],
    }
    df = make_df(
        spark,
        "team string, value double",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    quantiles = {
        "lowest": 0,
        "quarter": 0.25,
        "median": 0.5,
        "high": 0.999,
        "highest": 1,
    }
    actual = {
        team: values
        for team, *values in rows(exact_quantiles(df, ["team"], "value", quantiles))
    }
    assert actual == {
        g: pytest.approx(np.quantile(v, list(quantiles.values())), rel=1e-12)
        for g, v in groups.items()
    }


def test_rows_are_repeated_across_chunks(spark):
    repeated = repeat_rows(
        make_df(spark, "times bigint", [(1,), (3,), (4,), (10,)]),
        F.col("times"),
        "copy",
        chunk=3,
    )
    assert rows(repeated) == [
        (times, copy + 1) for times in (1, 3, 4, 10) for copy in range(times)
    ]


def test_stratified_sample_has_exact_sizes_and_is_unbiased_for_duplicates(spark):
    data = [("big", n if n % 3 else None) for n in range(9001)] + [
        ("small", 1),
        (None, 2),
        (None, 2),
    ]
    df = make_df(spark, "stratum string, value int", data)
    sample = rows(stratified_sample(df, "stratum", one_in=10, seed=0))

    sizes = Counter((stratum, size, weight) for stratum, _, size, weight in sample)
    assert sizes == {
        ("big", 9001, 9001 / 901): 901,
        ("small", 1, 1): 1,
        (None, 2, 2): 1,
    }
    sampled_counts = Counter(row[:2] for row in sample)
    assert sampled_counts <= Counter(data)
    assert sampled_counts["big", None] / 901 == pytest.approx(
        1 / 3, abs=2 / math.sqrt(901)
    )
    assert (
        rows(stratified_sample(df.repartition(5), "stratum", one_in=10, seed=0))
        == sample
    )
    assert rows(stratified_sample(df, "stratum", one_in=10, seed=1)) != sample


def generate_random_groups(seed, prefix):
    rng = random.Random(seed)
    sizes = [30, 12, 12, *(rng.randrange(5) for _ in range(30))]
    return {
        group: [f"{prefix}{n}" for n in rng.sample(range(36), size)]
        for group, size in enumerate(sizes)
    }


def test_cooccurring_pairs_match_brute_force(spark):
    groups = generate_random_groups(0, "m")
    rng = random.Random(0)
    won = {
        (group, member): rng.random() < 0.4
        for group in groups
        for member in groups[group]
    }
    outcomes = defaultdict(list)
    for group, members in groups.items():
        for a, b in combinations(sorted(members), 2):
            outcomes[a, b].append((won[group, a], won[group, b]))
    patterns = [(True, False), (False, True), (True, True)]
    expected = [
        (*pair, len(flags), *map(flags.count, patterns))
        for pair, flags in outcomes.items()
        if len(flags) >= 2
    ]

    members = make_df(
        spark,
        "project int, member string, won boolean",
        [(*key, flag) for key, flag in won.items()],
    )
    assert rows(
        overlap.find_cooccurring_pairs(members, "member", "project", "won")
    ) == sorted(expected)


@pytest.mark.parametrize("large", [3, 100])
def test_partner_counts_and_rankings_match_brute_force(spark, large):
    left = generate_random_groups(1, "m")
    right = generate_random_groups(2, "p")
    cooccurrences = defaultdict(Counter)
    for group, members in left.items():
        for member in members:
            cooccurrences[member].update(right[group])
    members = make_df(
        spark,
        "project int, member string",
        [(group, m) for group in left for m in left[group]],
    )
    partners = make_df(
        spark,
        "project int, partner string",
        [(group, p) for group in right for p in right[group]],
    )

    counts = overlap.count_partners(
        members, partners, "member", "partner", "project", large
    )
    assert rows(counts) == sorted(
        (member, len(freqs)) for member, freqs in cooccurrences.items() if freqs
    )
    ranked = {
        member: sorted(freqs.items(), key=lambda kv: (-kv[1], kv[0]))
        for member, freqs in cooccurrences.items()
    }
    expected = [
        (member, *item, rank)
        for member in ranked
        for rank, item in enumerate(ranked[member][:3], start=1)
    ]
    assert rows(
        overlap.top_partners(
            members, partners, "member", "partner", "project", 3, large
        )
    ) == sorted(expected)


def test_large_group_avoids_pair_explosion(spark):
    """Enumerating all pairs of the group's 200,000 members would produce 20 billion rows."""
    large_group = spark.range(200_000).selectExpr(
        "0 AS project", "id AS member", "true AS won"
    )
    members = large_group.union(
        make_df(
            spark,
            "project int, member bigint, won boolean",
            [(1, 5, True), (1, 9, False)],
        )
    )
    assert rows(
        overlap.find_cooccurring_pairs(members, "member", "project", "won")
    ) == [(5, 9, 2, 1, 0, 1)]


def test_two_large_groups_with_same_members_avoid_pair_explosion(spark):
    """Each group would produce 2.5 billion pairs if enumerated. The groups share half of their partners."""
    members = spark.range(100_000).selectExpr("id % 2 AS project", "id DIV 2 AS member")
    partners = members.selectExpr("project", "member + 25000 * project AS partner")
    counts = overlap.count_partners(members, partners, "member", "partner", "project")
    assert rows(counts.groupBy("partners").count()) == [(75_000, 50_000)]
    top = overlap.top_partners(members, partners, "member", "partner", "project", 1)
    assert rows(top.groupBy("partner", "meetings").count()) == [(25_000, 2, 50_000)]


@pytest.mark.parametrize("kind", ["bigint", "int", "string"])
def test_partial_counts_sum_to_distinct_count(spark, kind):
    extremes = [-(2**63), 2**63 - 1, 2**32] if kind == "bigint" else []
    values = [
        (key, value)
        for key in range(3)
        for value in [*range(-130, 130, key + 1), 0, 63, None, *extremes]
    ]
    df = make_df(spark, "key int, value bigint", values).withColumn(
        "value", F.col("value").cast(kind)
    )
    expected = [
        (key, len({value for row_key, value in values if row_key == key} - {None}))
        for key in range(3)
    ]
    assert (
        rows(
            partial_distinct_counts(df, ["key"], "value", "tally")
            .groupBy("key")
            .sum("tally")
        )
        == expected
    )
