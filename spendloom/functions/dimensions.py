"""Taxonomy and geography dimensions for supplier reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAXONOMY = ("practice", "category", "subcategory")
GEOGRAPHY = ("region", "country")
DIMENSIONS = TAXONOMY + GEOGRAPHY

# Output labels for missing dimensions and for projects that span multiple regions or countries.
UNAVAILABLE = "UNAVAILABLE"
MULTI_REGION_LABEL = "Global"
MULTI_COUNTRY_LABEL = "Multiple"


def fill_missing_dimensions(*columns: str) -> list[Column]:
    """Replace null and ``''`` in the columns with ``UNAVAILABLE``. Other values, even whitespace, are unchanged."""
    return [
        F.when(F.col(name) != "", F.col(name)).otherwise(UNAVAILABLE).alias(name)
        for name in columns
    ]


def is_populated(value: Column) -> Column:
    """Check whether a dimension has a value other than null, ``''`` or ``UNAVAILABLE``. The result is never null."""
    return value.isNotNull() & ~value.isin("", UNAVAILABLE)


def collapse_list(value: Column, label: str) -> Column:
    """Replace a ``;``-separated list with ``label``. Single values and nulls pass through."""
    return F.when(value.contains(";"), label).otherwise(value)
