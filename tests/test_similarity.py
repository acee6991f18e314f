import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest

from spendloom.operators import similarity
from spendloom.operators.similarity import find_fuzzy_matches, find_similar_pairs
from tests.support import make_df, rows


def grams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


@pytest.mark.parametrize("threshold, crowded_bucket", [(0.7, 500), (0.7, 1), (0.5, 4)])
def test_similar_pairs_match_brute_force(spark, threshold, crowded_bucket):
    rng = random.Random(crowded_bucket)
    base_texts = [
        "".join(rng.choices("abcé", k=length)) for length in [*range(3, 30), 400]
    ]
    texts = {"ab", "aaa", "aaaa", "abab", "baba", *base_texts}
    for base_text in base_texts * 4:
        edit_index = rng.randrange(len(base_text))
        texts.add(
            base_text[:edit_index]
            + rng.choice(["", "a", "xy"])
            + base_text[edit_index + 1 :]
        )
    pairs = combinations(sorted(filter(grams, texts)), 2)
    similarities = {
        (a, b): len(grams(a) & grams(b)) / len(grams(a) | grams(b)) for a, b in pairs
    }

    actual_df = find_similar_pairs(
        make_df(spark, "text string", [(text,) for text in texts]),
        threshold,
        crowded_bucket,
    )
    expected = sorted(
        (*pair, score) for pair, score in similarities.items() if score >= threshold
    )
    assert (
        sorted((*sorted([a, b]), score) for a, b, score in rows(actual_df)) == expected
    )


def brute_force_similar_pairs(texts, threshold):
    pairs = combinations([(text, grams(text)) for text in sorted(texts)], 2)
    return [
        (a, b, score)
        for (a, x), (b, y) in pairs
        if (score := len(x & y) / len(x | y)) >= threshold
    ]


def test_large_buckets_are_split_without_write_amplification(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("abcd", k=20)) for _ in range(1500)}
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def measure_bytes_written(large_bucket_threshold):
        steps_before = set(checkpoint_dir.glob("*/step-*"))
        actual = rows(
            find_similar_pairs(
                make_df(spark, "text string", [(text,) for text in texts]),
                0.7,
                large_bucket_threshold,
            )
        )
        assert (
            sorted((*sorted([a, b]), score) for a, b, score in actual)
            == brute_force_similar_pairs(texts, 0.7)
            != []
        )
        return sum(
            file.stat().st_size
            for step in set(checkpoint_dir.glob("*/step-*")) - steps_before
            for file in step.iterdir()
        )

    assert 0 < measure_bytes_written(5) < 1.2 * measure_bytes_written(len(texts))


def test_dissimilar_long_texts_are_pruned_before_shuffle(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghijklmno", k=700)) for _ in range(60)]
    texts += [texts[0] + "ltd", texts[1][:600], texts[2][:400]]
    texts_df = make_df(spark, "text string", [(text,) for text in texts])
    threshold = Fraction(7, 10)
    entries_df = similarity._build_bucket_entries(
        similarity._build_gram_sets(texts_df), threshold
    )
    assert (
        similarity._candidate_pairs(
            entries_df, threshold, similarity.LARGE_BUCKET_THRESHOLD
        ).count()
        == 2
    )
    actual = rows(find_similar_pairs(texts_df, 0.7))
    assert sorted(
        (*sorted([a, b]), score) for a, b, score in actual
    ) == brute_force_similar_pairs(texts, 0.7)


def test_multi_page_bucket_returns_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAGE_GRAMS", 400)
    texts = [f"boltandnutworks{number}" for number in range(120)]
    actual = rows(
        find_similar_pairs(
            make_df(spark, "text string", [(text,) for text in texts]), 0.7
        )
    )
    assert sorted(
        (*sorted([a, b]), score) for a, b, score in actual
    ) == brute_force_similar_pairs(texts, 0.7)


def test_fuzzy_matches_report_matching_rule(spark):
    # Deliberate misspellings of a made-up name.
    expected = {
        "bolt works": "same",
        **dict.fromkeys(
            ["blt works", "boolt works", "blot works", "bolt worms"], "typo"
        ),
        **dict.fromkeys(["bolt", "bolt wo"], "short"),
        "bolt works north": "long",
    }
    texts_df = make_df(
        spark,
        "text string",
        [(text,) for text in [*expected, "bol", "bolt workshop", "colt worms"]],
    )
    matches_df = find_fuzzy_matches(
        texts_df, make_df(spark, "known string", [("bolt works",), ("cog supply",)])
    )
    assert rows(matches_df) == sorted(
        (text, "bolt works", rule) for text, rule in expected.items()
    )
