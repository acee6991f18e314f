"""USD conversion of order values and data quality reports on exchange rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, sum_doubles, total
from spendloom.functions.dates import UNDATED, month_label, month_number, month_start
from spendloom.functions.nulls import all_not_null
from spendloom.operators.currency import is_convertible
from spendloom.operators.joins import lookup
from spendloom.plans.inputs import read_converted_orders
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize_if_large


def convert_currency(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert each order line to USD at the rate effective at the end of its month."""
    return read_converted_orders(spark, sources).select(
        "clientid",
        "po_number",
        "line_number",
        "loaded_at",
        "supplier_name_original",
        "po_created_date",
        "line_currency",
        F.col("value_po").cast("double"),
        "effective_at",
        *(
            F.col(name).cast("double")
            for name in ("rate_multiplier", "value_po_converted", "value_usd")
        ),
    )


def fx_month_end_rates(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each currency's closing rate for every month since its first rate, forward-filling missing months."""
    closing_rates = (
        read_source(spark, sources, "fx_rates")
        .filter(all_not_null("from_cur", "effdt"))
        .groupBy("from_cur", month_number("effdt").alias("published_in"))
        .agg(_latest_rate().alias("rate"), F.count("*").alias("published"))
    )
    next_published_month = F.lead("published_in").over(
        Window.partitionBy("from_cur").orderBy("published_in")
    )
    last_month = closing_rates.agg(F.max("published_in")).scalar()
    month = F.col("month")
    return (
        closing_rates.withColumn("valid_through", next_published_month - 1)
        .withColumn("valid_through", F.coalesce("valid_through", last_month))
        .withColumn("month", F.explode(F.sequence("published_in", "valid_through")))
        .select(
            "from_cur",
            F.year(month_start(month)).alias("eff_year"),
            F.month(month_start(month)).alias("eff_month"),
            F.col("rate.effdt").alias("effective_at"),
            "rate.rate_mult",
            F.when(month == F.col("published_in"), F.col("published"))
            .otherwise(0)
            .alias("rates_published"),
        )
    )


def fx_coverage_gaps(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report currencies and months with order lines valued at zero, left unconverted or converted at a stale rate."""
    created_date = F.col("po_created_date")
    gap_reason = (
        F.when(~F.col("has_rate"), "no_rate")
        .when(F.col("rate_multiplier").isNull(), "null_rate")
        .when(created_date.isNull(), "undated_order")
        .when(month_number("effective_at") < month_number(created_date), "old_rate")
    )
    return (
        read_converted_orders(spark, sources)
        .withColumn("problem", gap_reason)
        .filter(is_convertible() & all_not_null("problem"))
        .groupBy(
            "line_currency", month_label(created_date).alias("order_month"), "problem"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.countDistinct("clientid").alias("client_count"),
            sum_amounts("value_po").alias("value_po"),
        )
    )


def fx_restatement(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report how late-arriving and corrected rates changed originally booked USD values, per currency and month.

    Each order line was booked with the rates available at its load time, so it can only be restated if its final rate
    arrived later. These lines are grouped by currency, month, final rate and load time, and the original rate is
    looked up once per group. The number of groups is bounded by the date range, regardless of the line count.
    """
    rates = (
        read_source(spark, sources, "fx_rates")
        .groupBy(F.col("from_cur").alias("line_currency"), "effdt", "rate_mult")
        .agg(F.min("loaded_at").alias("known_since"))
    )
    final_rate_key = ["line_currency", "effective_at", "rate_multiplier"]
    lines = read_converted_orders(spark, sources).filter(is_convertible())
    lines = lookup(
        lines,
        rates.toDF(*final_rate_key, "final_since"),
        final_rate_key,
        null_safe=True,
    ).withColumns(
        {
            "order_month": month_label(F.col("po_created_date")),
            "booked_early_at": F.when(
                F.col("loaded_at") < F.col("final_since"), F.col("loaded_at")
            ),
        }
    )
    group_key = [*final_rate_key, "order_month", "booked_early_at"]
    groups = materialize_if_large(
        lines.groupBy(*group_key).agg(
            F.count("*").alias("lines"), sum_amounts("value_po").alias("value")
        )
    )

    rate_applies = (F.col("order_month") == UNDATED) | (
        F.col("effdt") <= F.col("effective_at")
    )
    booked_groups = (
        lookup(
            groups,
            rates,
            ["line_currency"],
            condition=rate_applies & (F.col("known_since") <= F.col("booked_early_at")),
        )
        .groupBy(*groups.columns)
        .agg(
            F.when(F.count("known_since") > 0, _latest_rate()["rate_mult"])
            .otherwise(0)
            .alias("booked_multiplier")
        )
    )

    is_restated = all_not_null("booked_early_at") & ~F.col(
        "booked_multiplier"
    ).eqNullSafe(F.col("rate_multiplier"))
    value = F.col("value")
    monthly_totals = booked_groups.groupBy("line_currency", "order_month").agg(
        F.sum("lines").alias("line_count"),
        total("lines", is_restated).alias("restated_lines"),
        sum_doubles(
            F.coalesce(value * F.col("booked_multiplier"), value), is_restated
        ).alias("booked_usd"),
        sum_doubles(
            F.coalesce(value * F.col("rate_multiplier"), value), is_restated
        ).alias("final_usd"),
    )
    return monthly_totals.filter(F.col("restated_lines") > 0)


def _latest_rate() -> Column:
    """Return an aggregate selecting the latest ``effdt`` and its highest ``rate_mult``. Nulls rank lowest."""
    return F.max(F.struct("effdt", "rate_mult"))
