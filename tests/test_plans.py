"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from spendloom import jobs
from spendloom.operators import pareto
from spendloom.plans.scorecard.assembly import attach_measures, build_scorecard
from spendloom.plans.scorecard.keys import KEY
from spendloom.plans.scorecard.purchasing import aggregate_spend
from spendloom.plans.scorecard.spine import build_spine
from spendloom.plans.staging.facts import STAGED_TABLES, derive_facts
from spendloom.sources.readers import read_sources
from spendloom.sources.workspace import materialize
from tests.support import alias, make_df, make_invoice, rows, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_pushes_down_quality_filters_and_prunes_columns(spark, warehouse, plan_of):
    plan = plan_of(jobs.market_concentration(spark, warehouse))
    assert (
        "(flag_spend_legit,Legitimate)"
        in re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    )
    assert "invoice_number" not in re.search(r"ReadSchema: (.*)", plan)[1]


def test_currency_conversion_does_not_shuffle_order_lines(
    spark, warehouse, at_both_sizes, plan_of
):
    plan = plan_of(jobs.convert_currency(spark, warehouse))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "BroadcastHashJoin" in plan_above_scan
    assert not re.search("Exchange|Sort|Window", plan_above_scan)


def test_growing_tables_are_not_broadcast_above_threshold(
    spark, warehouse, as_if_large, plan_of
):
    assert (
        plan_of(derive_facts(spark, warehouse, "s2c_facts")).count("SortMergeJoin") == 3
    )


def test_spine_joins_measures_without_shuffle(spark, at_both_sizes, plan_of):
    supplier_rows = [
        {
            "supplier_name": "A",
            "supplier_name_original": "A",
            "supplier_name_normalized": "A",
        }
    ]
    facts = {
        name: make_df(spark, staging.schema, supplier_rows)
        for name, staging in STAGED_TABLES.items()
    }
    joined = attach_measures(
        facts,
        make_df(spark, "supplier_aliases", []),
        make_df(spark, "supplier_master", []),
    )
    plan = plan_of(joined)
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
    assert joined.count() == 1 and not spark.catalog.listTables(
        "default", "spendloom_step*"
    )
    # Bucketing the measures reuses the aggregation's final shuffle.
    measures = aggregate_spend(facts["spend_facts"])
    assert plan_of(measures.repartition(4, *KEY)).count("Exchange") == plan_of(
        measures
    ).count("Exchange")


def test_measure_join_codegen_stays_within_jit_method_size_limit(spark):
    supplier_rows = [
        {
            "supplier_name": "A",
            "supplier_name_original": "A",
            "supplier_name_normalized": "A",
        }
    ]
    facts = {
        name: make_df(spark, staging.schema, supplier_rows)
        for name, staging in STAGED_TABLES.items()
    }
    scorecard = build_scorecard(
        facts,
        make_df(spark, "supplier_aliases", []),
        make_df(spark, "supplier_master", []),
    )
    assert len(scorecard.collect()) == 1
    code = spark._jvm.PythonSQLUtils.explainString(
        scorecard._jdf.queryExecution(), "codegen"
    )
    *other_sizes, largest_size = sorted(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    )
    # The JVM does not JIT-compile methods over 8,000 bytes. Only the last join includes the wide sourcing aggregate.
    assert largest_size <= 8000 and max(other_sizes) <= 3500


def test_spine_is_shuffled_by_name_only_once(spark, as_if_large, plan_of):
    keys_df = make_df(
        spark,
        ", ".join(f"{column} string" for column in KEY),
        [{"supplier_name_normalized": "a"}] * 2,
    )
    spine = build_spine(
        {"spend": keys_df}, make_df(spark, "supplier_aliases", [alias("a", "A")])
    )
    plan = plan_of(spine)
    plan_above_aggregate = plan[: plan.index("HashAggregate")]
    assert plan_above_aggregate.count("Exchange") == 1
    assert rows(spine, "supplier_name_normalized", "is_normalized", "is_in_spend") == [
        ("A", True, True)
    ]


def test_scorecard_aggregates_invoice_lines_without_materializing_them(
    spark, sources, monkeypatch
):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr("spendloom.plans.staging.facts.materialize", spy_materialize)
    scorecard = jobs.supplier_scorecard(
        spark, sources(spend_raw=[make_invoice("A", 80), make_invoice("B", 20)])
    )
    assert rows(scorecard, "supplier_name_normalized", "total_spend") == [("A", 80)]
    assert "po_number" in materialized_columns and "spend" not in materialized_columns


@pytest.mark.parametrize("job", [jobs.po_metrics, jobs.pr_metrics])
def test_distinct_counts_do_not_expand_rows(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward))
    assert "Expand" not in plan and ("bit_or" in plan) == (job is jobs.po_metrics)


def test_grand_total_does_not_rescan_materialized_weights(spark, plan_of):
    weights = spark.range(1, 100).selectExpr("string(id) AS name", "id AS weight")
    assert not re.search(
        "Subquery|Join", plan_of(pareto.apply_pareto_cutoff(weights, "name"))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(jobs.scorecard_shortlist(spark, awkward))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_scorecard_reads_each_fact_table_at_most_twice(spark, awkward, as_if_large):
    tables = read_sources(spark, awkward)
    sizes = {
        name: tables[name].count()
        for name in ("spend_raw", "po_lines", "pr_header", "pr_detail", "s2c_detail")
    }
    rows_read = {name: spark.sparkContext.accumulator(0) for name in sizes}

    def with_read_counter(name):
        counter = rows_read[name]
        return tables[name].filter(
            F.udf(lambda _: counter.add(1) is None, "boolean").asNondeterministic()(
                "loaded_at"
            )
        )

    jobs.supplier_scorecard(
        spark, tables | {name: with_read_counter(name) for name in sizes}
    )
    assert all(
        1 <= rows_read[name].value / size <= 2 for name, size in sizes.items()
    ), (rows_read, sizes)
