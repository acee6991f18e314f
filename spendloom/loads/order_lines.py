"""Order line tables: the current version of each line, and the full history partitioned by month."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import timestamp_literal, month_label
from spendloom.functions.nulls import all_not_null
from spendloom.loads.batches import Load, apply_new_loads
from spendloom.sources.files import Folder
from spendloom.sources.readers import Sources, open_feed
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import KeyedTable, Table
from spendloom.sources.workspace import scratch_path

LINE_KEY = ("clientid", "po_number", "line_number")

# Deduplication keeps the record that sorts highest by these columns for each line.
DEDUP_ORDER = ("loaded_at", "value_po", "supplier_name_original", "line_currency")

YEAR_END_CLOSE = datetime(2024, 1, 1)


class CurrentOrderLines:
    """Stores the latest record for each order line in ``lines``, and rows with a null key column in ``quarantine``."""

    def __init__(self, spark: SparkSession, target: str):
        self.lines = KeyedTable(spark, f"{target}/lines", LINE_KEY)
        self.quarantine = Table(spark, f"{target}/quarantine")

    def merge(self, load: Load) -> None:
        """Upsert the load's order lines. Loads may arrive out of order."""
        has_key = all_not_null(*LINE_KEY)
        self.quarantine.append(load.rows.filter(~has_key), load.label)
        updates_df = load.rows.filter(has_key).selectExpr(
            "*", "loaded_at AS first_loaded_at", "1 AS deliveries"
        )
        latest = F.max(F.struct(*DEDUP_ORDER))
        aggs = [
            *(
                latest[name].alias(name)
                for name in load.rows.columns
                if name in DEDUP_ORDER
            ),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.sum("deliveries").alias("deliveries"),
        ]
        self.lines.accumulate(updates_df, aggs, load.label)


def po_lines_upsert(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Upsert yearly loads into the current order lines table, resolving amended and duplicate lines."""
    target = target or scratch_path(spark, "current_order_lines")
    current = CurrentOrderLines(spark, target)
    apply_new_loads(open_feed(spark, sources, "po_lines"), target, current.merge)
    return current.lines.read()


class MonthlyOrderLines:
    """All order lines, partitioned as ``order_month=.../write=...``.

    Each write attempt gets its own subpartition in every month it has rows for, so existing files are neither read
    nor rewritten. An attempt is committed by its marker file: an interrupted write stays invisible in every month,
    and a committed load is not written again.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = Folder(spark, target)

    def add(self, load: Load) -> None:
        if any(self.folder.names(f"_finished/{load.label}@*")):
            return
        write_id = f"{load.label}@{uuid4().hex[:12]}"
        df = load.rows.withColumns(
            {
                "order_month": month_label(F.col("po_created_date")),
                "write": F.lit(write_id),
            }
        )
        # Rebalance to write each small month as one file and split skewed months across several tasks.
        writer = df.hint("rebalance", "order_month").write.partitionBy(
            "order_month", "write"
        )
        writer.parquet(self.folder.location, mode="append")
        self.folder.touch(f"_finished/{write_id}")

    def read(self) -> DataFrame:
        """Read the lines of all committed loads, with their ``order_month`` and ``load`` label."""
        schema = f"{SOURCE_SCHEMAS['po_lines']}, order_month string, write string"
        is_committed = F.col("write").isin(list(self.folder.names("_finished/*")))
        lines = (
            self.spark.read.schema(schema)
            .parquet(self.folder.location)
            .filter(is_committed)
        )
        return lines.withColumn("load", F.substring_index("write", "@", 1)).drop(
            "write"
        )


def po_month_backfill(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    late_from: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Partition order lines by month, backfill those loaded at or after ``late_from``, and return a monthly summary."""
    target = target or scratch_path(spark, "order_lines_by_month")
    table = MonthlyOrderLines(spark, target)
    is_late = F.col("loaded_at") >= timestamp_literal(late_from)
    apply_new_loads(
        open_feed(spark, sources, "po_lines"), target, table.add, period=is_late
    )
    return (
        table.read()
        .groupBy("order_month")
        .agg(
            F.count_if(~is_late).alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.bool_or(is_late).alias("rewritten"),
            F.countDistinct("clientid", "po_number").alias("order_count"),
        )
    )
