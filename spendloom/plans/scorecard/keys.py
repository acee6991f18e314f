"""The scorecard's composite key and helpers that conform staged tables to it."""

from pyspark.sql import DataFrame

from spendloom.columns import NAME
from spendloom.functions.dimensions import DIMENSIONS, GEOGRAPHY, TAXONOMY
from spendloom.functions.nulls import all_not_null
from spendloom.operators.cleaning import fill_dimensions

KEY = [NAME, *DIMENSIONS]

# Orders and requisitions have no taxonomy. It depends only on the supplier name and is joined after aggregation.
PURCHASE_KEY = [NAME, *GEOGRAPHY]


def prepare_sourcing_keys(s2c_facts: DataFrame) -> DataFrame:
    """Rename staged sourcing columns to match the key, drop rows with a null supplier and fill missing dimensions."""
    renamed = s2c_facts.withColumnsRenamed(
        {"supplier_name": NAME, "sub_category": "subcategory"}
    )
    return fill_dimensions(renamed.filter(all_not_null(NAME)))


def with_master_taxonomy(
    aggregated: DataFrame, supplier_master: DataFrame
) -> DataFrame:
    """Join the master taxonomy to rows aggregated by supplier and geography. Key columns come first in the result."""
    non_key_columns = [column for column in aggregated.columns if column not in KEY]
    return fill_dimensions(
        aggregated.join(supplier_master, NAME, "left"), TAXONOMY
    ).select(*KEY, *non_key_columns)
