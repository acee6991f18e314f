"""A streaming registry of suppliers across all feeds."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.aliases import alias_pairs, normalize_names
from spendloom.plans.inputs import (
    NAME_COLUMNS,
    PRESENCE_FLAGS,
    extract_supplier_mentions,
)
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.tables import KeyedTable
from spendloom.sources.workspace import materialize_if_large
from spendloom.streaming.job import StreamQuerySpec, StreamJob
from spendloom.streaming.replay import replay


class SupplierRegistry(StreamJob):
    """Track each supplier by normalized name, with the sources it appears in and its first and last load times."""

    feeds = tuple(NAME_COLUMNS)

    @cached_property
    def register(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/register", ["supplier_name"])

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        mentions_df = extract_supplier_mentions(feeds).select(
            "supplier_name",
            *(
                (F.col("source") == source).alias(flag)
                for source, flag in PRESENCE_FLAGS.items()
            ),
            F.col("loaded_at").alias("first_seen"),
            F.col("loaded_at").alias("last_seen"),
        )
        return [StreamQuerySpec(mentions_df, self.register, self._record)]

    def _record(self, batch_df: DataFrame, label: str) -> None:
        ordered_flag_cols = [
            PRESENCE_FLAGS[source] for source in ("spend", "po", "pr", "s2c")
        ]
        flag_exprs = [F.bool_or(flag).alias(flag) for flag in ordered_flag_cols]
        agg_exprs = [
            *flag_exprs,
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]
        raw_names_df = materialize_if_large(
            batch_df.groupBy("supplier_name").agg(*agg_exprs)
        )
        aliases_df = alias_pairs(
            read_source(self.spark, self.sources, "supplier_aliases")
        )
        self.register.accumulate(
            normalize_names(raw_names_df, aliases_df, "supplier_name"), agg_exprs, label
        )

    def result(self) -> DataFrame:
        return self.register.read()


def stream_source_presence(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Maintain a registry of suppliers, with the sources they appear in and when they were first and last seen."""
    return replay(SupplierRegistry(spark, sources, target))
