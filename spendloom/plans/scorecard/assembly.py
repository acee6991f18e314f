"""Assemble the scorecard by joining all measures to the spine."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME, ORIGINAL_NAME
from spendloom.functions.amounts import finite_or_zero
from spendloom.functions.dimensions import GEOGRAPHY
from spendloom.functions.names import BLOCKLIST
from spendloom.operators.cleaning import clean_names
from spendloom.plans.scorecard.keys import KEY
from spendloom.plans.scorecard.purchasing import (
    ORDER_COLUMNS,
    REQUISITION_COLUMNS,
    aggregate_orders,
    aggregate_requisitions,
    aggregate_spend,
)
from spendloom.plans.scorecard.release import (
    UNLIMITED_DROP_PCT,
    publish_scorecard,
    build_release_rules,
)
from spendloom.plans.scorecard.sourcing import (
    AWARD_KEY,
    compute_award_rate,
    measure_sourcing,
)
from spendloom.plans.scorecard.spine import build_spine, build_supplier_lists
from spendloom.plans.staging.facts import STAGED_TABLES, derive_facts
from spendloom.session import in_progress
from spendloom.sources.expectations import (
    FINDINGS_SCHEMA,
    read_findings,
    nullify_invalid_values,
)
from spendloom.sources.readers import (
    Sources,
    conform_to_schema,
    read_source,
    read_sources,
)
from spendloom.sources.tables import Table
from spendloom.sources.workspace import materialize, materialize_bucketed, scratch_path

# Published schema. Downstream consumers depend on the exact column names and order. Counts are also doubles.
SCHEMA = """
    supplier_name_normalized string, practice string, category string, subcategory string,
    region string, country string, is_normalized boolean,
    total_spend double, spend_clients_num double, average_spend_per_client_num double, spend_invoice_num double,
    number_of_projects_s2c double, number_of_clients_projects_exec_s2c double,
    total_spend_s2c double, total_addressable_spend_s2c double, total_savings_s2c double, percentage_savings_s2c double,
    average_spend_per_project_s2c double, average_addressable_spend_per_project_s2c double,
    incumbent_projects_num_s2c double, incumbent_awarded_projects_num_s2c double,
    incumbent_unawarded_projects_num_s2c double, unincumbent_invited_projects_num_s2c double,
    unincumbent_projects_num_s2c double, unincumbent_awarded_projects_num_s2c double,
    unincumbent_unwarded_projects_num_s2c double,
    incumbent_supplier_spend_percentage_s2c double, incumbent_awarded_spend_percentage_s2c double,
    incumbent_unawarded_spend_percentage_s2c double, unincumbent_supplier_spend_percentage_s2c double,
    unincumbent_awarded_spend_percentage_s2c double, unincumbent_unawarded_spend_percentage_s2c double,
    awarded_invited_supplier_percentage_s2c double,
    total_po_num_p2p double, total_po_client_num_p2p double,
    average_po_per_client_num_p2p double, total_po_value_num_p2p double,
    total_pr_num_p2p double, total_pr_client_num_p2p double,
    average_pr_per_client_num_p2p double, total_pr_value_num_p2p double,
    is_in_s2c boolean, is_in_spend boolean, is_in_p2ppo boolean, is_in_p2ppr boolean,
    is_outlier boolean, cumulative_spend double,
    is_incumbent_outlier boolean, is_incumbent_awarded_outlier boolean, is_incumbent_unawarded_outlier boolean,
    is_unincumbent_outlier boolean, is_unincumbent_awarded_outlier boolean, is_unincumbent_unawarded_outlier boolean,
    awarded_projects_num_s2c double, invited_projects_num_s2c double"""

# Columns summed row-wise to compute ``cumulative_spend``.
SPEND_TOTALS = (
    "total_spend",
    "total_spend_s2c",
    "total_po_value_num_p2p",
    "total_pr_value_num_p2p",
)

# Columns to materialize for the tables that the scorecard stages itself and reads more than once. Invoice lines are
# read only once, so they are aggregated directly without being materialized.
STAGED_COLUMNS = {
    "po_facts": [*ORDER_COLUMNS, ORIGINAL_NAME],
    "pr_facts": [*REQUISITION_COLUMNS, ORIGINAL_NAME],
    "s2c_facts": [
        *(
            "supplier_name",
            "practice",
            "category",
            "sub_category",
            *GEOGRAPHY,
            "projectid",
            "clientid",
        ),
        *("incumbent_status", "rfp_invite_status", "award_status"),
        *("total_spend_project_usd", "addressable_spend_usd", "project_savings_usd"),
    ],
}


def build_scorecard(
    facts: Mapping[str, DataFrame],
    supplier_aliases: DataFrame,
    supplier_master: DataFrame,
    *,
    lists: Mapping[str, DataFrame] | None = None,
    blocklist: Sequence[str] = BLOCKLIST,
    letters_only: bool = True,
    target: Table | None = None,
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
    label: str | None = None,
) -> DataFrame:
    """Build the scorecard from the four staged ``facts`` tables, and overwrite ``target`` under ``label`` if given.

    Rows come from the spine, which is built from ``lists`` if given. A source's measures are null for keys it lacks.
    Aliases are applied to spine names one more time than to staged invoice and sourcing names, so measures keyed by
    a name that is still an alias go unmatched; ``scorecard_spend_bridge`` reports the amount lost.

    Infinite or NaN totals become null and count as 0 in ``cumulative_spend``. The new target version records these
    violations, or is rejected if ``strict`` is set. It is also rejected if a source's volume drops by more than
    ``max_fall`` percent; see :mod:`spendloom.plans.scorecard.release`.
    """
    rows = attach_measures(facts, supplier_aliases, supplier_master, lists)
    savings_exceed_addressable = F.col("total_savings_s2c") > F.col(
        "total_addressable_spend_s2c"
    )
    rows = rows.withColumns(
        {
            "is_outlier": F.coalesce(savings_exceed_addressable, F.lit(False)),
            "cumulative_spend": reduce(add, map(finite_or_zero, SPEND_TOTALS)),
        }
    )
    scorecard = conform_to_schema(
        clean_names(rows, NAME, blocklist, letters_only), SCHEMA, "supplier_scorecard"
    )
    if target is None:
        return nullify_invalid_values(scorecard, build_release_rules(scorecard))
    publish_scorecard(target, scorecard, strict, label, max_fall)
    return target.read()


def attach_measures(
    facts: Mapping[str, DataFrame],
    supplier_aliases: DataFrame,
    supplier_master: DataFrame,
    lists: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Left-join the measures from all four sources to the spine.

    The spine and the aggregates are computed concurrently and bucketed identically on the join key, so the joins need
    no shuffle. Each has one row per key, so the buckets stay balanced even when the fact tables are skewed.
    """
    # Each join copies all accumulated columns, so join the widest aggregate last.
    measure_builders = {
        "spend": lambda: aggregate_spend(facts["spend_facts"]),
        "orders": lambda: aggregate_orders(facts["po_facts"], supplier_master),
        "requisitions": lambda: aggregate_requisitions(
            facts["pr_facts"], supplier_master
        ),
        "sourcing": lambda: measure_sourcing(facts["s2c_facts"]),
    }

    def materialize_aggregate(name: str) -> DataFrame:
        if name in measure_builders:
            return materialize_bucketed(
                _cast_counts_to_double(measure_builders[name]()), KEY
            )
        return materialize(
            _cast_counts_to_double(compute_award_rate(facts["s2c_facts"]))
        )

    with in_progress(
        supplier_master.sparkSession,
        materialize_aggregate,
        [*measure_builders, "award_rates"],
    ) as aggregates:
        if lists:
            spine = build_spine(lists, supplier_aliases)
        else:
            # These two aggregates have the same keys as their fact tables. Reuse them to avoid a rescan and shuffle.
            aggregated_facts = {
                "spend_facts": aggregates["spend"],
                "s2c_facts": aggregates["sourcing"],
            }
            lists = build_supplier_lists({**facts, **aggregated_facts}, supplier_master)
            spine = build_spine(
                lists, supplier_aliases, without_repeats=("spend", "s2c")
            )
        joined = materialize_bucketed(
            spine.join(aggregates["award_rates"], AWARD_KEY, "left"), KEY
        )
        for name in measure_builders:
            joined = joined.join(aggregates[name].hint("merge"), KEY, "left")
    return joined


def _cast_counts_to_double(df: DataFrame) -> DataFrame:
    """Cast counts to double early, to keep the final join's generated method under the JVM's 8,000-byte JIT limit."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype == "bigint"
        }
    )


def get_or_build_scorecard(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the scorecard from ``sources`` if provided; otherwise build it from the staged or raw tables."""
    if isinstance(sources, Mapping) and "supplier_scorecard" in sources:
        return read_source(spark, sources, "supplier_scorecard", SCHEMA)
    return supplier_scorecard(spark, sources)


def supplier_scorecard(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    letters_only: bool = True,
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> DataFrame:
    """Publish the scorecard of spend, sourcing, orders and requisitions per supplier, taxonomy and geography.

    Staged tables in ``sources`` are reused, and missing ones are staged first. Infinite or NaN totals are published
    as null and reported. With ``strict``, they fail the job instead and the previous scorecard is retained. It is also
    retained if the row, invoice line, project, order or requisition count would drop by more than ``max_fall`` percent.
    """
    table = Table(spark, target or scratch_path(spark, "supplier_scorecard"))

    def stage_table(name: str) -> DataFrame:
        return derive_facts(spark, sources, name, STAGED_COLUMNS.get(name, ()))

    # Start computing each table's measures as soon as it is staged, without waiting for the other tables.
    with in_progress(spark, stage_table, STAGED_TABLES) as facts:
        supplier_tables = read_sources(
            spark, sources, ["supplier_aliases", "supplier_master"]
        )
        return build_scorecard(
            facts,
            **supplier_tables,
            letters_only=letters_only,
            target=table,
            strict=strict,
            max_fall=max_fall,
        )


def scorecard_findings(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Publish the scorecard and return each validation rule with its failing rows and failure reasons."""
    target = target or scratch_path(spark, "supplier_scorecard")
    supplier_scorecard(spark, sources, target)
    return spark.createDataFrame(read_findings(Table(spark, target)), FINDINGS_SCHEMA)
