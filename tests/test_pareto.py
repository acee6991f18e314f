import random
from fractions import Fraction
from itertools import accumulate

import pytest

from spendloom.operators import pareto
from spendloom.plans.inputs import checked_lines
from spendloom.plans.spend.top_suppliers import top_spend_lines
from tests.support import make_df, sort_rows, make_invoice, rows

# Each case holds the supplier totals and the expected shares of suppliers within the cutoff.
CASES = {
    "exactly 90 is kept": ({"A": 50, "B": 40, "C": 10}, {"A": 50, "B": 40}),
    "the crossing supplier is left out": ({"A": 60, "B": 35, "C": 5}, {"A": 60}),
    "a dominant supplier empties the cut": ({"A": 95, "B": 5}, {}),
    "ties go by name": ({"A": 70, "C": 15, "B": 15}, {"A": 70, "B": 15}),
    "unnamed spend counts towards the whole": (
        {"A": 50, "B": 30, None: 20},
        {"A": 50, "B": 30},
    ),
    "credits net off": ({"A": 80, "B": 40, "C": -20}, {"A": 80}),
    "a whole of zero keeps nobody": ({"A": 10, "B": -10}, {}),
    "a negative whole turns the signs": ({"A": 50, "B": -30, "C": -120}, {"B": 30}),
}


def test_pareto_cutoff_returns_expected_shares(spark):
    totals = [
        (case, name, weight)
        for case, (weights, _) in CASES.items()
        for name, weight in weights.items()
    ]
    result = pareto.apply_pareto_cutoff(
        make_df(spark, "title string, name string, weight decimal(28,6)", totals),
        "name",
        ["title"],
    )
    expected = [
        (case, name, share)
        for case, (_, shares) in CASES.items()
        for name, share in shares.items()
    ]
    assert rows(result, "title", "name", "share") == sorted(expected)


def test_rows_with_null_names_are_not_counted(spark):
    lines = make_df(spark, "name string", [("A",)] * 5 + [("B",)] * 3 + [(None,)] * 2)
    assert rows(
        pareto.apply_pareto_cutoff(pareto.weigh_by_count(lines, "name"), "name")
    ) == [("A", 5, 62.5, 62.5)]


@pytest.mark.parametrize(
    "sign, digits, threshold", [(1, 4, 90), (1, 1, 72.5), (-1, 1, 90)]
)
def test_cutoff_and_rank_match_python_reference(
    spark, as_if_large, sign, digits, threshold
):
    rng = random.Random(digits)
    weights = {
        f"s{n}": sign * rng.choice([0, 7, 7, 7, -20, rng.randrange(60), n * n])
        for n in range(80)
    }
    names = sorted(weights, key=lambda name: (-weights[name], name))
    scaled_shares = [
        round(Fraction(weights[name], sum(weights.values())) * 10 ** (digits + 2))
        for name in names
    ]
    expected = sort_rows(
        (
            name,
            weights[name],
            rank,
            share / 10**digits,
            cumulative / 10**digits,
            share > 0 and cumulative <= threshold * 10**digits,
        )
        for rank, (name, share, cumulative) in enumerate(
            zip(names, scaled_shares, accumulate(scaled_shares)), start=1
        )
    )

    df = make_df(spark, "name string, weight bigint", weights.items())
    assert rows(pareto.rank(df, "name", threshold, digits)) == expected
    included = [
        (name, weight, share, cumulative)
        for name, weight, _, share, cumulative, is_kept in expected
        if is_kept
    ]
    assert (
        included
        and rows(pareto.apply_pareto_cutoff(df, "name", (), threshold, digits))
        == included
    )


def test_top_spend_report_has_expected_order_and_counts(spark):
    lines = [
        make_invoice("A", 500),
        make_invoice("A", "n/a"),
        make_invoice("B", 295),
        make_invoice("tiny", 5),
        make_invoice(None, 200),
    ]
    lines.append(make_invoice("C", 9999, flag_priority="priority"))
    report, counts = top_spend_lines(checked_lines(make_df(spark, "spend_raw", lines)))
    assert [row.supplier_name_normalized for row in report.collect()] == ["B", "A", "A"]
    assert counts._asdict() == {"used_lines": 5, "kept_suppliers": 2, "output_rows": 3}
