import pytest
from pyspark.sql import functions as F

from spendloom.jobs import convert_currency, fx_month_end_rates, fx_restatement
from spendloom.operators import joins
from spendloom.operators.currency import convert, prepare_conversion
from tests.support import make_df, rows


def make_rate(currency, effective_at, multiplier, loaded="2020-01-01"):
    return currency, effective_at, multiplier, loaded


def make_po_line(currency, value, created_at, **overrides):
    return {
        "line_currency": currency,
        "value_po": value,
        "po_created_date": created_at,
        **overrides,
    }


RATES = [
    make_rate("EUR", None, "9"),
    make_rate("EUR", "2023-01-15 00:00", "1.1"),
    make_rate("EUR", "2023-01-15 00:00", "1.0"),
    make_rate("EUR", "2023-01-15 00:00", None),
    make_rate("EUR", "2023-01-31 12:00", "1.2"),
    make_rate("EUR", "2023-04-01 00:00", "1.3"),
    make_rate("CHF", None, "0.9"),
    make_rate("GBP", "2023-01-01 00:00", None),
]

# Each case is a PO line followed by its expected rate_multiplier, value_po_converted and value_usd.
CONVERSIONS = [
    (make_po_line("EUR", 100, "2023-01-05 11:59"), 1.1, 110, 110),
    (make_po_line("EUR", 100, "2023-01-05 12:00"), 1.2, 120, 120),
    (make_po_line("EUR", 100, "2023-03-10 23:59"), 1.2, 120, 120),
    (make_po_line("EUR", 100, "2031-01-01 00:00"), 1.3, 130, 130),
    (make_po_line("EUR", 100, None), 1.3, 130, 130),
    (make_po_line("EUR", 100, "2022-12-31 00:00"), 0, 0, 0),
    (make_po_line("CHF", 100, None), 0.9, 90, 90),
    (make_po_line("CHF", 100, "2023-01-05 00:00"), 0, 0, 0),
    (make_po_line("GBP", 100, "2023-01-05 00:00"), None, None, 100),
    (make_po_line("usd", 100, "2023-01-05 00:00"), 0, 0, 0),
    (make_po_line("USD", 100, "2023-01-05 00:00"), None, None, 100),
    (make_po_line("", 100, None), None, None, 100),
    (make_po_line(None, 100, None), None, None, 100),
    (make_po_line("EUR", -100, "2023-01-05 00:00"), None, None, -100),
    (make_po_line("EUR", None, None), None, None, None),
]


def test_convert_currency_returns_expected_values(spark, sources, at_both_sizes):
    lines = [
        case[0] | {"line_number": number} for number, case in enumerate(CONVERSIONS)
    ]
    converted = convert_currency(spark, sources(po_lines=lines, fx_rates=RATES))
    expected = [(number, *case[1:]) for number, case in enumerate(CONVERSIONS)]
    assert (
        rows(
            converted,
            "line_number",
            "rate_multiplier",
            "value_po_converted",
            "value_usd",
        )
        == expected
    )


def test_prepared_rates_are_read_once_across_conversions(spark):
    rates_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda _: rates_read.add(1) is None, "boolean"
    ).asNondeterministic()
    convert_lines = prepare_conversion(
        make_df(spark, "fx_rates", RATES).filter(count_reads("loaded_at"))
    )
    for line, _, _, expected_usd in CONVERSIONS[:2]:
        assert rows(convert_lines(make_df(spark, "po_lines", [line])), "value_usd") == [
            (expected_usd,)
        ]
    assert rates_read.value == len(RATES)


@pytest.mark.parametrize("most_rows, is_broadcast", [(24, True), (23, False)])
def test_rate_calendar_broadcast_depends_on_exact_row_count(
    spark, capsys, monkeypatch, most_rows, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_rows)
    # The only CHF rate has a mistyped year, but it ends no validity period, so it adds no calendar months.
    rates = [
        make_rate("EUR", "2021-01-01", "2"),
        make_rate("EUR", "2023-01-01", "3"),
        make_rate("CHF", "9023-01-01", "1"),
    ]
    converted = convert(
        make_df(spark, "po_lines", [make_po_line("EUR", 10, "2022-12-05")]),
        make_df(spark, "fx_rates", rates),
    )
    converted.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast
    assert rows(converted, "value_usd") == [(20,)]


def test_month_end_rates_are_forward_filled_to_latest_month_across_currencies(
    spark, sources
):
    months = rows(
        fx_month_end_rates(spark, sources(fx_rates=RATES)),
        "from_cur",
        "eff_month",
        "rates_published",
    )
    published = {"EUR": [4, 0, 0, 1], "GBP": [1, 0, 0, 0]}
    assert months == [
        (code, month, n)
        for code, counts in published.items()
        for month, n in enumerate(counts, start=1)
    ]


def test_booked_value_uses_rates_as_of_line_load_time(spark, sources):
    rates = [
        make_rate("EUR", "2023-01-01", "1", loaded="2023-01-02"),
        make_rate("EUR", "2023-01-20", "2", loaded="2023-03-01"),
    ]
    load_dates = ["2023-01-01", "2023-01-02", "2023-02-28", "2023-03-01"]
    lines = [
        make_po_line("EUR", 10, "2023-01-01", loaded_at=load_date)
        for load_date in load_dates
    ]
    assert rows(fx_restatement(spark, sources(po_lines=lines, fx_rates=rates))) == [
        ("EUR", "2023-01", 4, 3, 20, 60)
    ]
