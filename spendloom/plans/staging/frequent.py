"""Supplier name frequency filter shared by purchase order and requisition staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.columns import ORIGINAL_NAME
from spendloom.operators import pareto
from spendloom.operators.aliases import prepare_normalization
from spendloom.operators.joins import fan_out
from spendloom.session import run_concurrently
from spendloom.sources.workspace import materialize_if_large


def filter_frequent_names(
    df: DataFrame, aliases: DataFrame, share_col: str, threshold: float
) -> DataFrame:
    """Filter to supplier names in the top ``threshold`` percent of rows, adding their share and canonical name.

    The cutoff applies to raw names, so one variant of a supplier's name can be dropped while another is kept. A
    variant with multiple alias rows produces one output row per match.

    Aliases are joined to the top names rather than to the input rows. The alias table grows with the data, but the
    cutoff keeps at most a million names, so the final join can usually avoid shuffling the input.
    """
    top_names, normalize = run_concurrently(
        df.sparkSession,
        lambda: pareto.apply_pareto_cutoff(
            pareto.weigh_by_count(df, ORIGINAL_NAME), ORIGINAL_NAME, threshold=threshold
        ),
        lambda: prepare_normalization(
            aliases, ORIGINAL_NAME, "supplier_name_normalized"
        ),
    )
    normalized_names = normalize(
        top_names.select(ORIGINAL_NAME, F.col("share").alias(share_col))
    )
    return fan_out(df, materialize_if_large(normalized_names), [ORIGINAL_NAME], "inner")
