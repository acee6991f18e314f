"""Per-client reports on supplier churn, off-contract spend and purchase order coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, total
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import aggregate_by_canonical_name
from spendloom.operators.joins import fan_out
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize


def supplier_churn(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count new, retained, returning and lost suppliers per client and year.

    A supplier counts as lost in the first inactive year after an active one. The year after the latest invoice in the
    dataset is excluded.
    """
    year = F.col("invoice_year")
    supplier_window = Window.partitionBy("client_id", "supplier_name").orderBy(year)
    active_years = (
        read_valid_invoice_lines(spark, sources)
        .filter(all_not_null("client_id", "supplier_name", "invoice_date"))
        .select(
            "client_id", "supplier_name", F.year("invoice_date").alias("invoice_year")
        )
        .distinct()
        .withColumns(
            {
                "previous": F.lag(year).over(supplier_window),
                "next": F.lead(year).over(supplier_window),
            }
        )
    )
    active_event = F.when(F.col("previous").isNull(), "new").when(
        F.col("previous") == year - 1, "retained"
    )
    churn_event = F.when(~F.col("next").eqNullSafe(year + 1), "lost")
    stacked_events = F.stack(
        F.lit(2), year, active_event.otherwise("returning"), year + 1, churn_event
    )
    events = active_years.select(
        "client_id", stacked_events.alias("invoice_year", "event")
    )

    event = F.col("event")
    event_counts = [
        F.count_if(event == kind).alias(f"{kind}_suppliers")
        for kind in ("new", "retained", "returning", "lost")
    ]
    counts = materialize(
        events.filter(event.isNotNull())
        .groupBy("client_id", "invoice_year")
        .agg(F.count_if(event != "lost").alias("active_suppliers"), *event_counts)
    )
    latest_year = counts.filter(F.col("active_suppliers") > 0).agg(F.max(year)).scalar()
    return counts.filter(year <= latest_year)


def off_contract_spend(spark: SparkSession, sources: Sources) -> DataFrame:
    """Split spend between awarded and non-awarded suppliers for each client and sourced subcategory."""
    market_keys = ["client_id", "subcategory"]
    awarded_suppliers = (
        read_source(spark, sources, "s2c_detail")
        .filter(
            (F.col("award_status") == 1)
            & all_not_null("projectid", "orig_supplier_name")
        )
        .select("projectid", F.col("orig_supplier_name").alias("supplier_name"))
    )
    projects = (
        read_source(spark, sources, "s2c_summary")
        .filter(all_not_null("projectid", "clientid") & (F.col("sub_category") != ""))
        .select(
            "projectid",
            F.col("clientid").alias("client_id"),
            F.col("sub_category").alias("subcategory"),
        )
        .distinct()
    )
    awards = fan_out(awarded_suppliers, projects, ["projectid"], "inner").select(
        *market_keys, "supplier_name"
    )
    lines = read_valid_invoice_lines(spark, sources).select(
        *market_keys, "supplier_name", "amount"
    )
    combined = union_by_name(
        [
            awards.withColumn("awarded", F.lit(True)),
            lines.selectExpr("*", "false AS awarded", "1 AS lines"),
        ]
    )

    awarded = F.col("awarded")
    agg_exprs = [
        F.bool_or(awarded).alias("awarded"),
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"),
    ]
    aliases = read_source(spark, sources, "supplier_aliases")
    suppliers = aggregate_by_canonical_name(
        combined, aliases, "supplier_name", market_keys, agg_exprs
    )
    market_totals = suppliers.groupBy(*market_keys).agg(
        F.count_if(awarded).alias("awarded_suppliers"),
        sum_amounts("amount", awarded).alias("on_contract_spend"),
        sum_amounts("amount", ~awarded).alias("off_contract_spend"),
        total("lines", ~awarded).alias("off_contract_lines"),
        F.sum("lines").alias("lines"),
    )
    return market_totals.filter(
        (F.col("awarded_suppliers") > 0) & (F.col("lines") > 0)
    ).drop("lines")


def po_coverage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report spend per client and year with suppliers that had no order from the client in that or the prior year.

    This spend bypassed purchasing. Invoices and orders share no document number, so they are matched on canonical
    supplier name.
    """
    client_supplier_keys = ["client_id", "supplier_name"]
    invoices = read_valid_invoice_lines(spark, sources).select(
        *client_supplier_keys, F.year("invoice_date").alias("year"), "amount"
    )
    orders = read_source(spark, sources, "po_lines").select(
        F.col("clientid").cast("string").alias("client_id"),
        F.col("supplier_name_original").alias("supplier_name"),
        F.year("po_created_date").alias("year"),
    )
    combined = union_by_name(
        [
            invoices.withColumn("invoiced", F.lit(True)),
            orders.withColumn("ordered", F.lit(True)),
        ]
    )
    aliases = read_source(spark, sources, "supplier_aliases")
    two_year_window = (
        Window.partitionBy(*client_supplier_keys).orderBy("year").rangeBetween(-1, 0)
    )
    agg_exprs = [
        F.sum("amount").alias("amount"),
        *(F.bool_or(flag).alias(flag) for flag in ("invoiced", "ordered")),
    ]
    valid_rows = combined.filter(all_not_null(*client_supplier_keys, "year"))
    yearly_totals = aggregate_by_canonical_name(
        valid_rows, aliases, "supplier_name", ["client_id", "year"], agg_exprs
    )
    yearly_totals = yearly_totals.withColumn(
        "uncovered", F.count("ordered").over(two_year_window) == 0
    )
    uncovered = F.col("uncovered")
    return (
        yearly_totals.filter("invoiced")
        .groupBy("client_id", F.col("year").alias("invoice_year"))
        .agg(
            F.count("*").alias("suppliers"),
            F.count_if(uncovered).alias("uncovered_suppliers"),
            sum_amounts("amount").alias("spend"),
            sum_amounts("amount", uncovered).alias("uncovered_spend"),
        )
    )
