import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendloom.llm import suffix_trees
from spendloom.llm.collocations import mine_collocations
from spendloom.llm.queries import top_collocations
from spendloom.llm.suffix_trees import count_phrases, partition_vertically
from spendloom.llm.tasks import ship_package
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_specification,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import rows


def skewed_documents():
    """Generate documents where one word makes up a third of the text and a five-word phrase repeats frequently."""
    rng = random.Random(0)
    words = [
        *["the"] * 12,
        *"abcdefg",
        "THE",
        "É",
        "é",
        "a\0",
        "new york",
        "x.",
        "\ty\n",
        ". it is all our own.",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    return [
        (*row, rng.choice(["en", "en", "de", "", None]))
        for row in enumerate(texts + EDGE_CASE_TEXTS)
    ]


def reference_counts(documents, max_words):
    counts = Counter()
    for _, text, scope in documents:
        for segment in re.split(
            "[.,;:!?\n-\r]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[scope or "", tuple(words[start:stop])] += 1
    return counts


@pytest.mark.parametrize(
    "max_words, min_count, group_suffixes", [(4, 5, 60), (2, 1, 10**6)]
)
def test_phrase_counts_match_reference_for_any_group_size(
    spark, max_words, min_count, group_suffixes
):
    documents = skewed_documents() * 2
    documents_df = with_conflicting_columns(
        make_corpus(spark, documents, "lang string"), "scope", "phrase", "count"
    )
    counts = reference_counts(documents, max_words).items()
    expected = [
        (scope, " ".join(words), len(words), count)
        for (scope, words), count in counts
        if count >= min_count
    ]
    assert rows(
        count_phrases(documents_df, F.col("lang"), max_words, min_count, group_suffixes)
    ) == sorted(expected)


def test_vertical_partitioning_respects_group_size_limit(spark):
    ship_package(spark)
    texts_df = make_corpus(spark, skewed_documents(), "lang string").selectExpr(
        "'all' AS scope", "text"
    )
    plan = partition_vertically(texts_df, 4, 200)
    groups = np.concatenate(
        [
            plan.place(suffixes)[0]
            for suffixes in suffix_trees._suffixes(texts_df.toArrow().to_batches(), 4)
        ]
    )
    sizes = np.bincount(groups[groups >= 0])
    assert len(plan.levels) == 4 and sizes.max() <= 200 and sizes.mean() > 150


def test_suffixes_are_independent_of_slice_size(monkeypatch):
    def decode_suffixes(slice_bytes):
        monkeypatch.setattr(suffix_trees, "SLICE_BYTES", slice_bytes)
        for suffixes in suffix_trees._suffixes(
            [pa.record_batch({"scope": ["all"], "text": [text]})], 4
        ):
            words = suffixes.vocabulary.take(suffixes.codes).to_pylist()
            yield from (
                words[start : start + length]
                for start, length in enumerate(suffixes.lengths)
            )

    text = " ".join(text for _, text, _ in skewed_documents()[:20])
    assert list(decode_suffixes(7)) == list(decode_suffixes(10**6))


def test_collocations_match_reference_ranking(spark, as_if_large):
    documents = skewed_documents()
    counts = reference_counts(documents, 4)
    expected = []
    for scope in ("", "de", "en"):
        frequent = {
            words: n
            for (phrase_scope, words), n in counts.items()
            if phrase_scope == scope and n >= 4 and len(words) > 1
        }
        scored = []
        for words, count in frequent.items():
            split_counts = [
                (counts[scope, words[:k]], counts[scope, words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda split: 2_000_000 * count // sum(split)
            )
            longer_phrases = (
                (phrase, n)
                for phrase, n in frequent.items()
                if len(phrase) > len(words)
            )
            superphrase_counts = (
                n
                for phrase, n in longer_phrases
                if words in (phrase[k : k + len(words)] for k in range(3))
            )
            if 100 * max(superphrase_counts, default=0) < 80 * count:
                scored.append(
                    (
                        " ".join(words),
                        count,
                        *weakest_split,
                        counts[scope, ()],
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [
            (scope, rank, *row) for rank, row in enumerate(scored[:150], start=1)
        ]
    documents_df = make_corpus(spark, documents, "lang string")
    assert (
        rows(
            mine_collocations(
                documents_df, F.col("lang"), 150, min_count=4, group_suffixes=300
            )
        )
        == expected
    )


def test_phrase_is_subsumed_by_superphrase_with_80_percent_of_its_count(spark):
    texts = [
        *["New York City"] * 4,
        "new york",
        *["ice cream cone"] * 3,
        "ice cream",
        "ice, cream",
    ]
    collocations_df = mine_collocations(
        make_corpus(spark, enumerate(texts)), F.lit("en"), 10, min_count=3
    )
    assert rows(
        collocations_df, "rank", "phrase", "count", "left_count", "right_count", "score"
    ) == [
        (1, "new york city", 4, 5, 4, 888_888),
        (2, "ice cream", 4, 5, 5, 800_000),
        (3, "ice cream cone", 3, 5, 3, 750_000),
    ]


def test_sample_corpus_matches_specification(spark, warehouse):
    assert_matches_specification(
        top_collocations(spark, warehouse),
        warehouse,
        "top_collocations",
        ["lang", "rank"],
    )
