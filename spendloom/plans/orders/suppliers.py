"""Purchase order reports by supplier."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.columns import ORIGINAL_NAME
from spendloom.functions.amounts import sum_doubles, total
from spendloom.functions.dates import UNDATED, month_number, month_start
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import aggregate_by_canonical_name
from spendloom.plans.inputs import read_converted_orders
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.tables import publish

# A sketch has at most 2 ** 14 registers (16 KB) and a standard error of 0.8%. Small sets take only a few bytes.
SKETCH_BITS = 14


def po_monthly_trend(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return monthly USD order value per supplier, with trailing 12-month and prior-year same-month totals."""
    lines = (
        read_converted_orders(spark, sources)
        .filter(all_not_null(ORIGINAL_NAME, "po_created_date"))
        .withColumnsRenamed({ORIGINAL_NAME: "supplier_name", "value_usd": "value"})
        .withColumns({"month": month_number("po_created_date"), "line_count": F.lit(1)})
    )
    aggregations = [total(name).alias(name) for name in ("line_count", "value")]
    monthly_totals = aggregate_by_canonical_name(
        lines,
        read_source(spark, sources, "supplier_aliases"),
        "supplier_name",
        ["month"],
        aggregations,
    )
    supplier_window = Window.partitionBy("supplier_name").orderBy("month")
    return monthly_totals.select(
        "supplier_name",
        month_start(F.col("month")).alias("order_month"),
        "line_count",
        F.col("value").cast("double").alias("value_usd"),
        F.sum("value")
        .over(supplier_window.rangeBetween(-11, 0))
        .cast("double")
        .alias("trailing_12m_usd"),
        F.sum("value")
        .over(supplier_window.rangeBetween(-12, -12))
        .cast("double")
        .alias("year_before_usd"),
    )


def po_dedup_loss(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report, per supplier, distinct order lines lost to scorecard deduplication because their values are equal."""
    order_key = ["clientid", "po_number"]
    losses = (
        read_converted_orders(spark, sources)
        .filter(all_not_null(ORIGINAL_NAME, *order_key, "line_number", "value_po"))
        .groupBy(ORIGINAL_NAME, *order_key, "region", "country", "value_usd")
        .agg((F.countDistinct("line_number") - 1).alias("lost"))
        .filter(F.col("lost") > 0)
    )
    return losses.groupBy(ORIGINAL_NAME).agg(
        F.sum("lost").alias("lost_lines"),
        sum_doubles(F.col("value_usd").cast("double") * F.col("lost")).alias(
            "lost_usd"
        ),
        F.countDistinct(*order_key).alias("order_count"),
    )


def build_reach_sketches(po_lines: DataFrame) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of ``orders`` and ``clients`` per supplier name and year."""

    def build_sketch(column: str) -> Column:
        # Hash values first, because the sketch would otherwise skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )

    period = F.coalesce(F.year("po_created_date").cast("string"), F.lit(UNDATED))
    return (
        po_lines.filter(all_not_null(ORIGINAL_NAME))
        .groupBy(ORIGINAL_NAME, period.alias("period"))
        .agg(
            F.count("*").alias("line_count"),
            build_sketch("po_number").alias("orders"),
            build_sketch("clientid").alias("clients"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per period and for ``all`` periods. Accepts unioned sketches from separate loads."""
    period_sketches = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return period_sketches.groupBy(ORIGINAL_NAME, "period").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("orders", "clients")
        ),
    )


def approx_supplier_reach(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Estimate each supplier's distinct orders and clients per year and overall, storing the sketches at ``target``."""
    return estimate_reach(
        publish(
            build_reach_sketches(read_source(spark, sources, "po_lines")),
            target,
            "supplier_reach",
        )
    )
