"""Data cleaning applied before publication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dimensions import DIMENSIONS, fill_missing_dimensions
from spendloom.functions.names import BLOCKLIST, label_unknown, rejection_reason


def fill_dimensions(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Replace null and ``''`` with ``UNAVAILABLE`` in the given columns."""
    return df.withColumns(dict(zip(dimensions, fill_missing_dimensions(*dimensions))))


def clean_names(
    df: DataFrame,
    name_col: str,
    blocklist: Sequence[str] = BLOCKLIST,
    letters_only: bool = True,
) -> DataFrame:
    """Replace blank names with ``UNKNOWN``, then drop the rows whose name is null or fails validation."""
    labelled = df.withColumn(name_col, label_unknown(F.col(name_col)))
    return labelled.filter(
        F.col(name_col).isNotNull()
        & rejection_reason(F.col(name_col), blocklist, letters_only).isNull()
    )
