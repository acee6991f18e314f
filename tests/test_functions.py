from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendloom.functions import amounts, dates, dimensions, names
from tests.support import at, make_df, rows


def evaluate(spark, dtype, column_fn, inputs):
    """Apply ``column_fn`` to a column of ``inputs`` and return a dict mapping each input to its result."""
    df = make_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_amount_returns_decimal_or_null(spark):
    valid = {
        " 12.5 ": "12.5",
        "+3": "3",
        "-.5": "-0.5",
        "1.250E+03": "1250",
        "-0.0000005": "-0.000001",
    }
    invalid = [
        "",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "1,250.00",
        "12,50",
        "$5",
        "(5)",
        "12d",
        "1e30",
        "١٢",
        None,
    ]
    invalid += ["\t12", "12\n", "\x0012", " 12\r ", "\x7f12", "12\x7f", "1\t2"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, "string", amounts.parse_amount, expected) == expected


def test_sum_doubles_is_order_independent(spark):
    df = make_df(
        spark,
        "value double",
        [(0.1,), (0.2,), (1e12,), (-1e12,), (-0.3,), (float("nan"),), (None,)],
    )
    for num_partitions in (1, 5):
        assert rows(
            df.repartition(num_partitions).agg(amounts.sum_doubles("value"))
        ) == [(0.0,)]


def test_sum_doubles_exactly_matches_decimal_sum_for_whole_and_fractional_cents(spark):
    unscaled_expr = "shiftright(xxhash64(id), int(4 + id DIV 4 % 60))"
    df = spark.range(100_000).selectExpr(
        "id DIV 4 AS key", f"{unscaled_expr} / pow(10, id % 5) AS value"
    )
    decimal_sum = F.sum(F.col("value").cast(amounts.EXACT_AMOUNT)).cast("double")
    comparison_df = df.groupBy("key").agg(
        (amounts.sum_doubles("value") == decimal_sum).alias("agree")
    )
    assert rows(comparison_df.select("agree").distinct()) == [(True,)]


MILLIONTHS = st.integers(-(10**20), 10**20) | st.integers(-400, 400)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(MILLIONTHS, MILLIONTHS), min_size=40, max_size=60),
    st.sampled_from([0, 4]),
)
@example(
    [
        (5, 8),
        (3, 8),
        (1, 200),
        (3, 200),
        (-5, 8),
        (5, -8),
        (-3, -8),
        (1, 0),
        (10**20, 1),
    ],
    0,
)
@example(
    [
        (1, 2 * 10**6),
        (3, 2 * 10**6),
        (10**12 + 1, 2 * 10**18),
        (3 * 10**12 - 1, 2 * 10**18),
    ],
    4,
)
def test_scaled_percentage_rounds_half_to_even_exactly(spark, pairs, digits):
    data = [
        (n, *(f"{Decimal(value).scaleb(-6):f}" for value in pair))
        for n, pair in enumerate(pairs)
    ]
    df = make_df(spark, "n int, part decimal(38,6), whole decimal(38,6)", data)
    expected = [
        round(Fraction(part, total) * 10 ** (digits + 2)) if total else None
        for part, total in pairs
    ]
    scaled_pct = amounts.scaled_percentage(F.col("part"), F.col("whole"), digits).alias(
        "units"
    )
    assert rows(df.select("n", scaled_pct)) == list(enumerate(expected))


def test_month_end_preserves_time_of_day(spark):
    expected = {
        at("2024-02-01 13:14:15.000016"): at("2024-02-29 13:14:15.000016"),
        at("2022-03-13 02:30"): at("2022-03-31 02:30"),
        at("2022-12-31 00:00"): at("2022-12-31 00:00"),
        None: None,
    }
    df = make_df(spark, "value timestamp_ntz", [(value,) for value in expected])
    assert dict(rows(df.withColumn("end", dates.month_end(F.col("value"))))) == expected


def test_seconds_between_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        "dusk timestamp_ntz, dawn timestamp_ntz",
        [("2022-03-13 01:00", "2022-03-13 04:00")],
    )
    assert rows(df.select(dates.seconds_between(F.col("dusk"), F.col("dawn")))) == [
        (3 * 3600,)
    ]


def test_only_null_and_empty_dimensions_are_filled(spark):
    expected = {None: "UNAVAILABLE", "": "UNAVAILABLE", " ": " ", "East": "East"}
    assert (
        evaluate(
            spark,
            "string",
            lambda _: dimensions.fill_missing_dimensions("value")[0],
            expected,
        )
        == expected
    )


def test_rejection_reason_returns_first_matching_rule(spark):
    expected = {
        **dict.fromkeys(["Acme", "", " ", "Acme\u00a0Works", "Acme\tWorks", None]),
        **dict.fromkeys(["DUMMY co.", "Contest Suppliers"], "blocklist"),
        "12345": "numeric",
        **dict.fromkeys(["3M", "Acme Inc.", "Zoë", "123\n", "١٢٣"], "characters"),
    }
    assert evaluate(spark, "string", names.rejection_reason, expected) == expected


@pytest.mark.parametrize("blocklist, reason", [(["n.a."], "blocklist"), ([], None)])
def test_name_rules_are_configurable(spark, blocklist, reason):
    expected = {
        "3M": None,
        "Dummy": None,
        "noah": None,
        "N.A.": reason,
        "42": "numeric",
    }
    assert (
        evaluate(
            spark,
            "string",
            lambda name: names.rejection_reason(name, blocklist, False),
            expected,
        )
        == expected
    )


def test_core_name_normalizes_text_and_strips_legal_suffixes(spark):
    expected = {
        "The ACMÉ Tools Co., Ltd.": "acme tools",
        " acme  tools": "acme tools",
        "Co Op": "co op",
        "-": "",
    }
    assert evaluate(spark, "string", names.core_name, expected) == expected


def test_trigrams_count_code_points(spark):
    expected = {
        "A-b": [],
        "aa aa": ["aaa"],
        "É\U0001d419x.Y": ["É\U0001d419x", "\U0001d419xy"],
    }
    assert (
        evaluate(
            spark,
            "string",
            lambda name: names.trigrams(names.to_match_key(name)),
            expected,
        )
        == expected
    )
