"""Tests that check approximate and non-deterministic jobs against exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendloom import jobs
from spendloom.plans.orders.suppliers import estimate_reach, build_reach_sketches
from spendloom.sources.readers import read_source, read_sources
from spendloom.specifications import load_specification
from tests.support import query_duckdb, rows


@pytest.fixture(params=["warehouse", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantile_estimates_are_within_rank_error_tolerance(spark, folder):
    def build_rank_check(p):
        low = f"greatest(floor(({p} - 0.002) * n), 1)"
        high = f"least(ceil(({p} + 0.002) * n) + 1, n)"
        return f"spend_p{round(p * 100)} BETWEEN amounts[{low}::INT] AND amounts[{high}::INT]"

    checks = f"""
        SELECT line_count = n AND {build_rank_check(0.5)} AND {build_rank_check(0.9)} AND {build_rank_check(0.99)}
        FROM (
            SELECT subcategory, region, count(*) AS n, list(amount::DOUBLE ORDER BY amount) AS amounts
            FROM ({load_specification("checked_lines")}) WHERE amount IS NOT NULL GROUP BY ALL
        ) FULL JOIN estimates USING (subcategory, region)"""
    assert set(
        rows(
            query_duckdb(
                folder, checks, estimates=jobs.approx_spend_quantiles(spark, folder)
            )
        )
    ) == {(True,)}


def test_reach_estimates_are_within_five_percent(spark, folder):
    checks = """
        SELECT line_count = lines AND sign(approx_orders) = sign(orders) AND sign(approx_clients) = sign(clients)
            AND abs(approx_orders - orders) <= greatest(1, 0.05 * orders)
            AND abs(approx_clients - clients) <= greatest(1, 0.05 * clients)
        FROM (
            SELECT supplier_name_original, period, count(*) AS lines,
                count(DISTINCT po_number) AS orders, count(DISTINCT clientid) AS clients
            FROM (
                SELECT *, unnest(['all', coalesce(year(po_created_date)::VARCHAR, 'undated')]) AS period FROM po_lines
            )
            WHERE supplier_name_original IS NOT NULL GROUP BY ALL
        ) FULL JOIN estimates USING (supplier_name_original, period)"""
    assert set(
        rows(
            query_duckdb(
                folder, checks, estimates=jobs.approx_supplier_reach(spark, folder)
            )
        )
    ) == {(True,)}


def generate_orders(spark, template_df, num_rows, **columns):
    null_columns = {name: F.lit(None).cast(dtype) for name, dtype in template_df.dtypes}
    return spark.range(num_rows).withColumns(null_columns | columns)


def test_sketches_of_overlapping_loads_can_be_merged(spark, awkward):
    template_df = read_source(spark, awkward, "po_lines")
    first, second = (
        build_reach_sketches(
            generate_orders(
                spark,
                template_df,
                num_rows,
                supplier_name_original=F.lit("A"),
                po_number=F.hex("id"),
            )
        )
        for num_rows in (60_000, 100_000)
    )
    estimates = rows(
        estimate_reach(first.union(second)).filter("period = 'all'"),
        "line_count",
        "approx_orders",
    )
    assert estimates == [(160_000, pytest.approx(100_000, rel=0.03))]


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, sources
):
    tables = read_sources(spark, sources())
    row_id = F.col("id")
    num_rows = 300_000
    name = (
        F.when(row_id % 3 == 0, "")
        .when(row_id % 999 == 1, "frequent")
        .when(row_id % 2100 == 2, "rare")
        .otherwise(F.hex(row_id))
    )
    tables["po_lines"] = generate_orders(
        spark, tables["po_lines"], num_rows, supplier_name_original=name
    )
    counts = {"": 100_000, "frequent": 301}
    expected = [
        ("po", name, pytest.approx(count, abs=0.0005 * num_rows), num_rows)
        for name, count in counts.items()
    ]
    assert rows(jobs.approx_frequent_suppliers(spark, tables)) == expected


def test_frequent_names_agree_with_exact_counts(spark, folder):
    checks = f"""
        SELECT CASE WHEN approx_rows IS NULL THEN row_count < 0.001 * whole
            ELSE row_count >= 0.0005 * whole AND abs(approx_rows - row_count) <= 0.0005 * whole
                AND source_rows = whole END
        FROM (
            SELECT source, supplier_name AS supplier_name_original, row_count,
                sum(row_count) OVER (PARTITION BY source) AS whole
            FROM ({load_specification("pareto_by_count")})
        ) FULL JOIN estimates USING (source, supplier_name_original)"""
    assert set(
        rows(
            query_duckdb(
                folder, checks, estimates=jobs.approx_frequent_suppliers(spark, folder)
            )
        )
    ) == {(True,)}


def test_audit_sample_draws_one_percent_of_each_practice(spark, folder):
    columns = (
        "practice",
        "client_id",
        "supplier_name",
        "invoice_number",
        "total_spend",
        "loaded_at",
    )
    population = rows(
        query_duckdb(folder, load_specification("checked_lines")), *columns
    )
    sample = rows(jobs.spend_audit_sample(spark, folder))
    assert Counter(row[:6] for row in sample) <= Counter(population)
    sample_sizes = {
        (practice, n): -(-n // 100)
        for practice, n in Counter(row[0] for row in population).items()
    }
    assert Counter((row[0], *row[6:]) for row in sample) == {
        (p, n, n / k): k for (p, n), k in sample_sizes.items()
    }


def test_preview_returns_subset_of_source_rows(spark, folder):
    headers = Counter(map(repr, rows(read_source(spark, folder, "pr_header"))))
    preview = Counter(map(repr, rows(jobs.pr_header_preview(spark, folder))))
    assert preview <= headers and preview.total() == min(100, headers.total())


def test_pr_supplier_ranking_is_sorted_by_count_descending(spark, awkward):
    counts = (
        jobs.pr_supplier_ranking(spark, awkward)
        .toArrow()["supplier_pr_count"]
        .to_pylist()
    )
    assert counts == sorted(counts, reverse=True)
