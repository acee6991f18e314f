"""Supplier segmentation with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts
from spendloom.functions.nulls import all_not_null
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources
from spendloom.sources.workspace import materialize

MEASURES = ("line_count", "client_count", "country_count", "gross_spend")

# Centroid initialisation modes, tried in order until no cluster is empty.
INIT_MODES = ("k-means||", "k-means||", "random", "random", "random")


def supplier_segments(
    spark: SparkSession, sources: Sources, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster suppliers by spend and by line, client and country counts. Segment 0 holds the smallest suppliers.

    Each measure is transformed with ln(1 + x) and standardised, so that none dominates because of its scale.
    """
    suppliers = materialize(
        read_valid_invoice_lines(spark, sources)
        .filter(all_not_null("supplier_name"))
        .groupBy("supplier_name", "client_id", "country")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.greatest("amount", F.lit(0))).alias("gross"),
        )
        .groupBy("supplier_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.countDistinct("client_id").alias("client_count"),
            F.countDistinct("country").alias("country_count"),
            sum_amounts("gross").alias("gross_spend"),
        )
    )
    with_features = suppliers.withColumn("features", _standardised_features(suppliers))
    points = materialize(with_features.groupBy("features").count())
    segments = min(segments, points.count())
    if segments < 2:
        return suppliers.withColumn("segment", F.lit(0))

    model = _fit(points, segments, seed)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = F.lit(
        [cluster_order.index(cluster) for cluster in range(len(centroid_sums))]
    )[F.col("prediction")]
    return model.transform(with_features).select(
        *suppliers.columns, segment.alias("segment")
    )


def _standardised_features(suppliers: DataFrame) -> Column:
    log_cols = [F.log1p(measure) for measure in MEASURES]
    stats = suppliers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return array_to_vector(F.array(*scaled))


def _fit(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct feature vectors, weighted by supplier count."""
    for attempt, init_mode in enumerate(INIT_MODES):
        kmeans = KMeans(
            k=segments,
            initMode=init_mode,
            seed=seed + attempt,
            weightCol="count",
            maxIter=60,
            tol=0.005,
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
