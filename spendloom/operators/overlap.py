"""Co-occurrence counts within groups, such as suppliers in sourcing projects, without self-joining a huge group.

Each member's largest group is excluded from pair generation. Partners come from its other groups only, and the largest
one is then accounted for exactly by its size or by a lookup. A dominant group is the largest for all of its members,
so it generates no pairs at all. For totals and top-N lists, members with the same set of large groups also share that
work through one representative member. Nothing is capped or estimated.

Inputs must have one row per group and member, without nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import fan_out, lookup
from spendloom.operators.ordered import top_n_per_group
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, materialize_if_large

LARGE_GROUP_THRESHOLD = 256


def find_cooccurring_pairs(
    members: DataFrame, member: str, group: str, flag: str
) -> DataFrame:
    """Return the pairs ``a < b`` that share at least two groups, with their co-occurrence count in ``meetings``.

    ``only_a``, ``only_b`` and ``both`` count the co-occurrences by which side has the boolean ``flag`` set.

    The smaller of two shared groups is neither member's largest, so every such pair is found. The only co-occurrence
    this can miss is in the smaller of the two excluded groups, which is checked with a lookup.
    """
    members = members.select(group, member, flag)
    other_groups = _exclude_largest_group(members, member, group)

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {member: side, flag: f"flag_{side}", "_largest": f"largest_{side}"}
        )

    flag_a, flag_b = F.col("flag_a"), F.col("flag_b")
    conditions = {
        "meetings": flag_a.isNotNull() & flag_b.isNotNull(),
        "only_a": flag_a & ~flag_b,
        "only_b": ~flag_a & flag_b,
        "both": flag_a & flag_b,
    }
    pairs = materialize_if_large(
        fan_out(
            rename_for_side(other_groups, "a"),
            rename_for_side(other_groups, "b"),
            [group],
            "inner",
        )
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b", F.least("largest_a", "largest_b")[group].alias(group))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, rename_for_side(members, side), [group, side])
    totals = [
        (F.col(name) + F.when(condition, 1).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return pairs.select("a", "b", *totals).filter(F.col("meetings") >= 2)


def count_partners(
    members: DataFrame,
    partners: DataFrame,
    member: str,
    partner: str,
    group: str,
    large: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Count each member's distinct ``partners`` across all its groups. Members without partners are omitted."""
    cooccurrences = _Cooccurrences(members, partners, member, partner, group, large)
    outside_largest = cooccurrences.in_sets.filter(
        F.col("_in_largest").isNull()
    ).select("_set", F.lit(1).alias("_size"))
    set_counts = (
        union_by_name([cooccurrences.sets, outside_largest])
        .groupBy("_set")
        .agg(F.sum("_size").alias("_size"))
    )
    only_in_small = cooccurrences.in_small.filter(F.col("_in_set").isNull()).select(
        member, F.lit(1).alias("_size")
    )
    partial_counts = union_by_name(
        [lookup(cooccurrences.set_of, set_counts, ["_set"], "inner"), only_in_small]
    )
    return partial_counts.groupBy(member).agg(F.sum("_size").alias("partners"))


def top_partners(
    members: DataFrame,
    partners: DataFrame,
    member: str,
    partner: str,
    group: str,
    n: int,
    large: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each member's top ``n`` partners by ``meetings`` with their ``position``. Ties sort by partner ascending.

    Partners found only in the largest group all tie at one co-occurrence, so only its first ``n`` are needed. Likewise,
    the top ``n`` of a group set cover all partners that don't also share a small group with the member.
    """

    def select_top_n(candidates: list[DataFrame], key_col: str) -> DataFrame:
        pair_counts = (
            union_by_name(candidates)
            .groupBy(key_col, partner)
            .agg(F.max("meetings").alias("meetings"))
        )
        return top_n_per_group(pair_counts, [key_col], [F.desc("meetings"), partner], n)

    cooccurrences = _Cooccurrences(members, partners, member, partner, group, large)
    first_partners = top_n_per_group(
        cooccurrences.large_partners, [group], [partner], n
    ).withColumn("meetings", F.lit(1))
    top_per_set = select_top_n(
        [
            cooccurrences.in_sets,
            lookup(cooccurrences.sets, first_partners, [group], "inner"),
        ],
        "_set",
    )
    return select_top_n(
        [
            cooccurrences.in_small,
            lookup(cooccurrences.set_of, top_per_set, ["_set"], "inner"),
        ],
        member,
    )


class _Cooccurrences:
    """Member-partner co-occurrence counts (``meetings``), split by whether a group has more than ``large`` partners.

    ``set_of`` maps each member of a large group to its ``_set`` of large groups, and ``sets`` maps each set to its
    largest group and that group's ``_size``. ``in_sets`` holds the partners from a set's other groups, and ``in_small``
    those from a member's small groups. Both count all co-occurrences of their pairs, including those in excluded groups.
    """

    def __init__(
        self,
        members: DataFrame,
        partners: DataFrame,
        member: str,
        partner: str,
        group: str,
        large: int,
    ):
        members = members.select(group, member)
        partners = partners.select(group, partner)
        large_groups = materialize(
            partners.groupBy(group)
            .agg(F.count("*").alias("_size"))
            .filter(F.col("_size") > large)
        )
        self.large_partners = lookup(partners, large_groups, [group], "left_semi")
        large_memberships = lookup(members, large_groups, [group], "inner")

        # Identify each set by a 128-bit hash, because a member may be in too many groups to collect into one row.
        set_hash = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(half), group)).alias(half)
                for half in ("low", "high")
            )
        )
        largest = F.max(F.struct("_size", group))
        set_aggs = [
            set_hash.alias("_set"),
            largest[group].alias(group),
            largest["_size"].alias("_size"),
        ]
        member_sets = materialize(large_memberships.groupBy(member).agg(*set_aggs))
        representatives = member_sets.groupBy("_set", group, "_size").agg(
            F.min(member).alias(member)
        )
        self.set_of = member_sets.select(member, "_set")
        self.sets = representatives.drop(member)

        def flag_in_largest(pairs: DataFrame) -> DataFrame:
            return lookup(
                pairs,
                self.large_partners.withColumn("_in_largest", F.lit(1)),
                [group, partner],
            )

        set_groups = lookup(
            large_memberships.drop("_size"),
            representatives.withColumnRenamed(group, "_largest"),
            [member],
            "inner",
        )
        set_pairs = fan_out(
            set_groups.filter(F.col(group) != F.col("_largest")),
            self.large_partners,
            [group],
            "inner",
        )
        set_pair_counts = flag_in_largest(
            set_pairs.groupBy("_set", F.col("_largest").alias(group), partner).count()
        )
        self.in_sets = materialize(
            set_pair_counts.withColumn(
                "meetings", F.col("count") + F.zeroifnull("_in_largest")
            )
        )

        pairs = lookup(
            members,
            lookup(partners, large_groups, [group], "left_anti"),
            [group],
            "inner",
        )
        pairs = flag_in_largest(
            lookup(pairs.groupBy(member, partner).count(), member_sets, [member])
        )
        pairs = lookup(
            pairs, self.in_sets.select("_set", partner, "meetings"), ["_set", partner]
        )
        count_in_set = F.coalesce("meetings", "_in_largest")
        self.in_small = pairs.withColumns(
            {
                "_in_set": count_in_set,
                "meetings": F.col("count") + F.zeroifnull(count_in_set),
            }
        )


def _exclude_largest_group(members: DataFrame, member: str, group: str) -> DataFrame:
    """Drop the row for each member's largest group, and record that group in ``_largest`` on the remaining rows."""
    with_sizes = lookup(
        members,
        members.groupBy(group).agg(F.count("*").alias("_size")),
        [group],
        "inner",
    )
    largest = with_sizes.groupBy(member).agg(
        F.max(F.struct("_size", group)).alias("_largest")
    )
    return materialize_if_large(
        lookup(members, largest, [member], "inner").filter(
            F.col(group) != F.col("_largest")[group]
        )
    )
