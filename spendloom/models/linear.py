"""Spark MLlib linear models that take plain DataFrame columns as features.

Numeric columns are used as is, and string or boolean columns are treated as categorical. Features are hashed, so null
and unseen values need no special handling, and the model's size doesn't depend on the data.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 2**14
FIT_PARAMS = {"maxIter": 40, "tol": 1e-4, "regParam": 0.005}


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on a 0/1 label, and add the probability of 1 to ``scoring_df`` as ``output_col``."""
    num_examples, num_positives = training_df.agg(
        F.count(label_col), F.count_if(F.col(label_col) == 1)
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(labelCol=label_col, **FIT_PARAMS).fit(
        _vectorize(training_df, feature_cols)
    )
    # Send only the coefficients to the executors. The model's training summary references the SparkSession, which
    # can't be serialized once a query has been observed in it.
    log_odds = _dot_product(model.coefficients.toArray().tolist()) + model.intercept
    return _vectorize(scoring_df, feature_cols).select(
        *scoring_df.columns, (1 - 1 / (1 + F.exp(log_odds))).alias(output_col)
    )


def predict_value(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a ridge regression and add its prediction to ``scoring_df`` as ``output_col``, or 0 without training data."""
    min_label, max_label = training_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return scoring_df.withColumn(output_col, F.lit(min_label or 0.0))
    model = LinearRegression(labelCol=label_col, **FIT_PARAMS).fit(
        _vectorize(training_df, feature_cols)
    )
    return model.transform(_vectorize(scoring_df, feature_cols)).select(
        *scoring_df.columns, F.col("prediction").alias(output_col)
    )


def _vectorize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    ).transform(df)


def _dot_product(weights: Sequence[float]) -> Column:
    """Return the dot product of ``weights`` and the hashed ``features`` column, which is always a sparse vector."""
    # Passing the weights as one string takes a single JVM call. They are parsed once, during query planning.
    weight_array = F.split(F.lit(",".join(map(repr, weights))), ",").cast(
        "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: weight_array[index] * value,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
