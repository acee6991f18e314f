"""Currency conversion of order lines at the exchange rate effective at month end.

This is an as-of join. The rates are first expanded into a month-end calendar, so each line gets its rate from a hash
join on currency and month. Lines are never sorted, and aren't shuffled if the calendar is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.dates import month_end, month_number
from spendloom.operators.joins import Transform, lookup, with_join_hint
from spendloom.sources.workspace import materialize_with_metrics

BASE_CURRENCY = "USD"


def is_convertible(base_currency: str = BASE_CURRENCY) -> Column:
    """Return whether a line has a positive value and a non-empty foreign currency code. Codes are compared exactly."""
    return F.coalesce(
        ~F.col("line_currency").isin("", base_currency) & (F.col("value_po") > 0),
        F.lit(False),
    )


def convert(
    lines: DataFrame, rates: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Add each line's exchange rate and base currency value as exact decimals. No rows are added or dropped.

    Uses the currency's latest rate as of the last day of the month of ``po_created_date``, at the order's time of
    day. Orders with a null date use the latest rate overall, and only they can match a rate with a null date.

    ==================  ============  ================  ===================  ======================
    line                ``has_rate``  ``effective_at``  ``rate_multiplier``  ``value_po_converted``
    ==================  ============  ================  ===================  ======================
    rate found          true          rate date         rate                 value times rate
    no rate found       false         null              0                    0
    not convertible     false         null              null                 null
    ==================  ============  ================  ===================  ======================

    ``value_usd`` is the converted value, falling back to the original value if null. A currency without rates
    therefore yields 0, while a negative foreign amount passes through unconverted.
    """
    return prepare_conversion(rates, base_currency)(lines)


def prepare_conversion(
    rates: DataFrame, base_currency: str = BASE_CURRENCY
) -> Transform:
    """Snapshot ``rates`` and return a reusable transform that applies :func:`convert`.

    The rates are read once, so all lines use the same snapshot. The same pass computes the calendar's exact row count.
    """
    month_count = F.greatest(F.col("_last_month") - F.col("_first_month") + 1, F.lit(0))
    periods, metrics = materialize_with_metrics(
        _build_validity_periods(rates), periods=F.count("*"), months=total(month_count)
    )
    cutoff = F.col("_cutoff")
    valid_from = F.col("_since")
    valid_to = F.col("_until")
    latest_rates = periods.filter(valid_to.isNull()).selectExpr(
        "_currency",
        "_since AS _last_since",
        "_rate AS _last_rate",
        "true AS _is_listed",
    )
    latest_rates, calendar = with_join_hint(
        latest_rates, metrics.periods
    ), with_join_hint(_explode_month_ends(periods), metrics.months)
    join_cols = {
        "_currency": F.when(is_convertible(base_currency), F.col("line_currency")),
        "_month": month_number("po_created_date"),
        "_cutoff": month_end(F.col("po_created_date")),
    }

    use_latest_rate = F.col("_is_listed") & (
        cutoff.isNull() | (F.col("_last_since") <= cutoff)
    )
    multiplier = (
        F.when(use_latest_rate, F.col("_last_rate"))
        .when(valid_from.isNotNull(), F.col("_rate"))
        .when(F.col("_currency").isNotNull(), 0)
    )
    rate_cols = [
        (use_latest_rate.eqNullSafe(True) | valid_from.isNotNull()).alias("has_rate"),
        F.when(use_latest_rate, F.col("_last_since"))
        .otherwise(valid_from)
        .alias("effective_at"),
        multiplier.alias("rate_multiplier"),
    ]

    def convert_lines(lines: DataFrame) -> DataFrame:
        joined = lookup(lines.withColumns(join_cols), latest_rates, ["_currency"])
        joined = lookup(
            joined,
            calendar,
            ["_currency", "_month"],
            condition=(valid_from <= cutoff) & (cutoff < valid_to),
        )
        joined = joined.select(*lines.columns, *rate_cols)
        converted = joined.withColumn(
            "value_po_converted", F.col("value_po") * F.col("rate_multiplier")
        )
        return converted.withColumn(
            "value_usd", F.coalesce("value_po_converted", "value_po")
        )

    return convert_lines


def _build_validity_periods(rates: DataFrame) -> DataFrame:
    """Return the maximum ``_rate`` per currency and date, valid over ``[_since, _until)``. Null dates sort first.

    A closed period overlaps the last day of each month from ``_first_month`` to ``_last_month``.
    """
    by_date = rates.groupBy(
        F.col("from_cur").alias("_currency"), F.col("effdt").alias("_since")
    )
    next_start = F.lead("_since").over(
        Window.partitionBy("_currency").orderBy("_since")
    )
    valid_to = F.col("_until")
    last_month = month_number(valid_to) - (
        valid_to.cast("date") < F.last_day(valid_to)
    ).cast("int")
    periods = by_date.agg(F.max("rate_mult").alias("_rate")).withColumn(
        "_until", next_start
    )
    return periods.withColumns(
        {"_first_month": month_number("_since"), "_last_month": last_month}
    )


def _explode_month_ends(periods: DataFrame) -> DataFrame:
    """Explode each closed period into one row per ``_month`` whose last day it overlaps.

    The result has about one row per currency and month.
    """
    months = F.explode(F.sequence("_first_month", "_last_month"))
    return periods.filter("_first_month <= _last_month").withColumn("_month", months)
