"""Scorecard measures for sourcing projects.

Amounts are summed over staged rows, so a project with two contacts has its amounts double-counted. Project counts are
distinct counts and are unaffected. The ``percentage`` columns hold fractions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.amounts import sum_amounts, ratio, total
from spendloom.plans.inputs import any_status
from spendloom.plans.scorecard.keys import KEY, prepare_sourcing_keys
from spendloom.plans.staging.facts import derive_facts
from spendloom.plans.staging.sourcing import suppliers_with_projects
from spendloom.sources.readers import Sources, read_sources

AWARD_KEY = [NAME, "subcategory"]


class Cohort(NamedTuple):
    """A status filter and the output column names for the measures of the matching rows."""

    condition: str
    projects: str
    savings_ratio: str | None = None
    outlier: str | None = None


# "Unincumbent" means non-incumbent. Downstream consumers depend on these column names, including the "unwarded" typo.
COHORTS = (
    Cohort(
        "incumbent_status = 1",
        "incumbent_projects_num_s2c",
        "incumbent_supplier_spend_percentage_s2c",
        "is_incumbent_outlier",
    ),
    Cohort(
        "incumbent_status = 1 AND award_status = 1",
        "incumbent_awarded_projects_num_s2c",
        "incumbent_awarded_spend_percentage_s2c",
        "is_incumbent_awarded_outlier",
    ),
    Cohort(
        "incumbent_status = 1 AND award_status = 0",
        "incumbent_unawarded_projects_num_s2c",
        "incumbent_unawarded_spend_percentage_s2c",
        "is_incumbent_unawarded_outlier",
    ),
    Cohort(
        "incumbent_status = 0 AND rfp_invite_status = 1",
        "unincumbent_invited_projects_num_s2c",
    ),
    Cohort(
        "incumbent_status = 0",
        "unincumbent_projects_num_s2c",
        "unincumbent_supplier_spend_percentage_s2c",
        "is_unincumbent_outlier",
    ),
    Cohort(
        "incumbent_status = 0 AND award_status = 1",
        "unincumbent_awarded_projects_num_s2c",
        "unincumbent_awarded_spend_percentage_s2c",
        "is_unincumbent_awarded_outlier",
    ),
    Cohort(
        "incumbent_status = 0 AND award_status = 0",
        "unincumbent_unwarded_projects_num_s2c",
        "unincumbent_unawarded_spend_percentage_s2c",
        "is_unincumbent_unawarded_outlier",
    ),
)

PROJECT_MEASURES = (
    "number_of_projects_s2c",
    "number_of_clients_projects_exec_s2c",
    "total_spend_s2c",
    "total_addressable_spend_s2c",
    "total_savings_s2c",
    "percentage_savings_s2c",
    "average_spend_per_project_s2c",
    "average_addressable_spend_per_project_s2c",
)
COHORT_MEASURES = (
    *(cohort.projects for cohort in COHORTS),
    *(cohort.savings_ratio for cohort in COHORTS if cohort.savings_ratio),
    *(cohort.outlier for cohort in COHORTS if cohort.outlier),
)


def measure_sourcing(s2c_facts: DataFrame) -> DataFrame:
    """Compute ``PROJECT_MEASURES`` and ``COHORT_MEASURES`` per key. Empty cohorts produce nulls, not zeros.

    Counts and amounts are aggregated separately to avoid carrying wide decimals through the distinct counts.
    Both results are partitioned by the key, so joining them needs no extra shuffle.
    """
    keyed_facts = prepare_sourcing_keys(s2c_facts)
    project_count = F.col("number_of_projects_s2c")
    averages = {
        "average_spend_per_project_s2c": ratio(F.col("total_spend_s2c"), project_count),
        "average_addressable_spend_per_project_s2c": ratio(
            F.col("total_addressable_spend_s2c"), project_count
        ),
    }
    return (
        _count_projects(keyed_facts)
        .join(_sum_amounts(keyed_facts), KEY)
        .withColumns(averages)
    )


def _count_projects(df: DataFrame) -> DataFrame:
    """Count distinct projects, clients and cohort projects per key.

    Pre-aggregating to one row per project and one per client replaces nine distinct counts with plain counts.
    """
    id_cols = ["projectid", "clientid"]
    deduplicated = df.groupingSets(
        [[*KEY, id_col] for id_col in id_cols], *KEY, *id_cols
    ).agg(
        *(
            F.expr(f"bool_or({cohort.condition}) AS {cohort.projects}")
            for cohort in COHORTS
        )
    )
    return deduplicated.groupBy(*KEY).agg(
        F.count("projectid").alias("number_of_projects_s2c"),
        F.count("clientid").alias("number_of_clients_projects_exec_s2c"),
        *(
            _count_flagged_projects(cohort.projects).alias(cohort.projects)
            for cohort in COHORTS
        ),
    )


def _sum_amounts(df: DataFrame) -> DataFrame:
    measures = [
        sum_amounts("total_spend_project_usd").alias("total_spend_s2c"),
        sum_amounts("addressable_spend_usd").alias("total_addressable_spend_s2c"),
        sum_amounts("project_savings_usd").alias("total_savings_s2c"),
        ratio(total("project_savings_usd"), total("addressable_spend_usd")).alias(
            "percentage_savings_s2c"
        ),
    ]
    for cohort in (cohort for cohort in COHORTS if cohort.savings_ratio):
        in_cohort = F.expr(cohort.condition)
        savings = total("project_savings_usd", in_cohort)
        addressable = total("addressable_spend_usd", in_cohort)
        measures.append(ratio(savings, addressable).alias(cohort.savings_ratio))
        measures.append(
            F.when(F.bool_or(in_cohort), savings > addressable).alias(cohort.outlier)
        )
    return df.groupBy(*KEY).agg(*measures)


def compute_award_rate(s2c_facts: DataFrame) -> DataFrame:
    """Compute the ratio of awarded to invited projects for each supplier and subcategory with at least one award.

    A supplier can win an award without an invitation, so the rate can exceed 1.
    """
    projects = (
        prepare_sourcing_keys(s2c_facts)
        .filter("award_status = 1 OR rfp_invite_status = 1")
        .groupBy(*AWARD_KEY, "projectid")
        .agg(
            any_status("award_status").alias("awarded"),
            any_status("rfp_invite_status").alias("invited"),
        )
    )
    awarded_count = _count_flagged_projects("awarded")
    invited_count = _count_flagged_projects("invited")
    rates = projects.groupBy(*AWARD_KEY).agg(
        awarded_count.alias("awarded_projects_num_s2c"),
        invited_count.alias("invited_projects_num_s2c"),
        ratio(awarded_count, invited_count).alias(
            "awarded_invited_supplier_percentage_s2c"
        ),
    )
    return rates.filter(F.col("awarded_projects_num_s2c").isNotNull())


def _count_flagged_projects(flag: str) -> Column:
    """Count flagged projects with a non-null ID, or return null if no row is flagged. Expects one row per project."""
    return F.expr(f"sum(int(projectid IS NOT NULL)) FILTER (WHERE {flag})")


def s2c_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return sourcing project counts, client counts, spend and savings per supplier, taxonomy and geography."""
    return measure_sourcing(derive_facts(spark, sources, "s2c_facts")).select(
        *KEY, *PROJECT_MEASURES
    )


def s2c_cohort_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return project counts, savings ratios and outlier flags per scorecard key, by incumbent and award status."""
    return measure_sourcing(derive_facts(spark, sources, "s2c_facts")).select(
        *KEY, *COHORT_MEASURES
    )


def award_rate(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return awarded and invited project counts and their ratio per supplier and subcategory."""
    tables = read_sources(
        spark, sources, ["s2c_detail", "s2c_summary", "supplier_aliases"]
    )
    return compute_award_rate(suppliers_with_projects(**tables))
