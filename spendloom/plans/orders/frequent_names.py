"""Reports on the most frequent supplier names in orders (source ``po``) and requisitions (source ``pr``)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.operators import pareto
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import extract_supplier_mentions
from spendloom.session import map_concurrently
from spendloom.sources.readers import Sources, read_sources

COUNTED_SOURCES = ("po", "pr")

# With this many counters, a sketch overestimates a name's count by at most about 0.02% of all rows. A 0.075% cutoff
# therefore includes every name with a share of at least 0.1% and none with less than 0.05%.
MAX_TRACKED_NAMES = 12_000
MIN_REPORTED_SHARE = 0.00075
MERGE_BUCKETS = 256


def pareto_by_count(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Rank all names in each source by row count, with share, cumulative share and whether staging retains them."""
    names = _read_names(spark, sources)

    def rank_source(source: str) -> DataFrame:
        weights = pareto.weigh_by_count(
            names.filter(F.col("source") == source), "supplier_name", ["source"]
        )
        return pareto.rank(weights, "supplier_name", threshold)

    ranked = union_by_name(
        map_concurrently(spark, rank_source, COUNTED_SOURCES)
    ).withColumnRenamed("weight", "row_count")
    return ranked.select(
        "source",
        "supplier_name",
        "position",
        "row_count",
        "share",
        "running_share",
        "kept",
    )


def pareto_threshold_sweep(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the names and rows that the Pareto cutoff retains per source at each integer threshold from 1 to 100.

    The ranking is computed once: a name is retained at every threshold at or above its cumulative share.
    """
    weights = pareto.weigh_by_count(
        _read_names(spark, sources), "supplier_name", ["source"]
    )
    ranked = pareto.apply_pareto_cutoff(
        weights, "supplier_name", ["source"], threshold=100
    )
    min_thresholds = ranked.select(
        "source", F.ceil("running_share").alias("threshold"), "weight"
    )
    source_column = F.explode(F.lit(list(COUNTED_SOURCES))).alias("source")
    all_thresholds = spark.range(1, 101, numPartitions=1).select(
        source_column, F.col("id").alias("threshold")
    )
    increments = (
        union_by_name([min_thresholds, all_thresholds])
        .groupBy("source", "threshold")
        .agg(
            F.count("weight").alias("names"),
            F.sum("weight").alias("rows"),
            F.min("weight").alias("smallest"),
        )
    )
    cumulative_window = Window.partitionBy("source").orderBy("threshold")
    return increments.select(
        "source",
        F.col("threshold").cast("int"),
        F.sum("names").over(cumulative_window).alias("names_kept"),
        F.sum(F.zeroifnull("rows")).over(cumulative_window).alias("rows_kept"),
        F.min("smallest").over(cumulative_window).alias("smallest_count"),
    )


def approx_frequent_suppliers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find names with at least 0.1% of a source's rows, in a single pass that shuffles only fixed-size sketches.

    Per-partition sketches are merged in two stages so that no single task has to merge them all.
    """
    max_tracked = F.lit(MAX_TRACKED_NAMES)
    bucket_sketches = (
        _read_names(spark, sources)
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("source", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("supplier_name"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketches = bucket_sketches.groupBy("source").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("source_rows"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    )
    name_counts = merged_sketches.select(
        "source",
        estimates.alias("supplier_name_original", "approx_rows"),
        "source_rows",
    )
    return name_counts.filter(
        F.col("approx_rows") >= F.col("source_rows") * MIN_REPORTED_SHARE
    )


def _read_names(spark: SparkSession, sources: Sources) -> DataFrame:
    return extract_supplier_mentions(
        read_sources(spark, sources, ["po_lines", "pr_header", "pr_detail"])
    )
