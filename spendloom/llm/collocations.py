"""Collocation mining: find frequent phrases whose parts rarely occur without each other.

Each two-way split of a phrase is scored with the Dice coefficient: twice the phrase count divided by the sum of the
part counts. A phrase takes the minimum over its splits, so a true collocation prefixed by a common word scores low.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.suffix_trees import GROUP_SUFFIXES, count_phrases
from spendloom.operators.joins import lookup, with_join_hint
from spendloom.operators.ordered import with_running_sums
from spendloom.sources.workspace import materialize_with_metrics

PERFECT_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    scope: Column,
    top_k: int,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return the ``top_k`` phrases of two or more words for each ``scope``, such as a language.

    The output columns are ``scope, rank, phrase, count, left_count, right_count, n_words, score``. The left and right
    counts come from the lowest-scoring split (the first on a tie), and ``n_words`` is the scope's total word count. The
    score is in millionths, rounded down. Ties are broken by descending count, then by phrase in ascending byte order.

    A phrase is excluded if a single longer frequent phrase containing it has at least ``subsumption_percent`` of its
    count. All other document columns are ignored; see :func:`~spendloom.llm.suffix_trees.count_phrases` for
    tokenization, nulls, duplicate rows and long texts. The result is empty if no phrase is frequent, as on empty input.
    """
    frequent = count_phrases(documents, scope, max_words, min_count, group_suffixes)
    phrase_counts, metrics = materialize_with_metrics(
        frequent, scopes=F.count_if(F.col("size") == 0)
    )
    phrases = phrase_counts.filter("size > 1").withColumn(
        "words", F.split("phrase", " ")
    )
    candidates = _weakest_splits(phrases, phrase_counts).join(
        _max_extension_counts(phrases), ["scope", "phrase"], "left"
    )
    is_subsumed = (
        _widen_count("extension_count") * 100
        >= _widen_count("count") * subsumption_percent
    )
    order = [F.desc("score"), F.desc("count"), "phrase"]
    # Rank with a running count, which distributes a scope across tasks; a window function would use only one.
    ranked = with_running_sums(
        candidates.filter(~is_subsumed.eqNullSafe(True)),
        ["scope"],
        order,
        {"rank": F.lit(1)},
    )
    scope_totals = with_join_hint(
        phrase_counts.filter("size = 0").selectExpr("scope", "count AS n_words"),
        metrics.scopes,
    )
    top_phrases = lookup(ranked.filter(F.col("rank") <= top_k), scope_totals, ["scope"])
    return top_phrases.select(
        "scope",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def _weakest_splits(phrases: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each phrase.

    Every part of a frequent phrase is itself frequent, so it is always present in ``phrase_counts``.
    """
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    split_pos = F.col("cut")
    for side, part in {
        "left": _words(1, split_pos),
        "right": _words(split_pos + 1, F.size("words")),
    }.items():
        part_counts = phrase_counts.selectExpr(
            "scope", "phrase AS part", f"count AS {side}_count"
        )
        splits = lookup(
            splits.withColumn("part", part), part_counts, ["scope", "part"], "inner"
        )
    score = F.call_function(
        "div",
        _widen_count("count") * 2 * PERFECT_SCORE,
        _widen_count("left_count") + _widen_count("right_count"),
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    return splits.groupBy("scope", "phrase").agg(
        F.max("count").alias("count"),
        *(
            weakest_split[name].alias(name)
            for name in ("left_count", "right_count", "score")
        ),
    )


def _max_extension_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase contained in longer frequent phrases, return the maximum count among them.

    Only one-word extensions need checking, since a subphrase is at least as frequent as any phrase containing it.
    """
    subphrase = F.explode(
        F.array(*(_words(start, F.size("words") - 1) for start in (1, 2)))
    )
    extensions = phrases.filter("size > 2").select(
        "scope", subphrase.alias("phrase"), "count"
    )
    return extensions.groupBy("scope", "phrase").agg(
        F.max("count").alias("extension_count")
    )


def _words(start: Column | int, max_length: Column) -> Column:
    return F.array_join(F.slice("words", start, max_length), " ")


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal, since products of counts can overflow 64 bits."""
    return F.col(count_col).cast("decimal(20,0)")
