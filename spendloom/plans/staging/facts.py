"""Registry of staged fact tables for downstream jobs."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.staging import orders, requisitions, sourcing, spend
from spendloom.session import map_concurrently
from spendloom.sources.readers import Sources, read_source, read_sources
from spendloom.sources.workspace import materialize


class StagingSpec(NamedTuple):
    sources: tuple[str, ...]
    transform: Callable[..., DataFrame]
    schema: str


STAGED_TABLES = {
    "spend_facts": StagingSpec(spend.SOURCES, spend.stage_spend, spend.SCHEMA),
    "po_facts": StagingSpec(orders.SOURCES, orders.stage_orders, orders.SCHEMA),
    "pr_facts": StagingSpec(
        requisitions.SOURCES, requisitions.stage_requisitions, requisitions.SCHEMA
    ),
    "s2c_facts": StagingSpec(
        sourcing.SOURCES, sourcing.stage_sourcing, sourcing.SCHEMA
    ),
}


def derive_facts(
    spark: SparkSession,
    sources: Sources,
    name: str,
    materialize_cols: Sequence[str] = (),
) -> DataFrame:
    """Read a staged table if ``sources`` lists it, otherwise derive it from the raw sources.

    Callers that read the result more than once should pass ``materialize_cols``. A derived table is then pruned to
    those columns and materialized in the shared workspace.
    """
    spec = STAGED_TABLES[name]
    if isinstance(sources, Mapping) and name in sources:
        return read_source(spark, sources, name, spec.schema)
    facts = spec.transform(**read_sources(spark, sources, spec.sources))
    return materialize(facts.select(*materialize_cols)) if materialize_cols else facts


def derive_all_facts(
    spark: SparkSession, sources: Sources, names: Sequence[str] = tuple(STAGED_TABLES)
) -> dict[str, DataFrame]:
    """Run :func:`derive_facts` concurrently for the given tables (all four by default)."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: derive_facts(spark, sources, name), names
            ),
        )
    )
