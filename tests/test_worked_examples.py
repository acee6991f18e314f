"""Test report jobs against hand-calculated results on small datasets."""

from datetime import date, timedelta
from math import inf, nan

import pytest

from spendloom import jobs
from tests.support import alias, make_invoice, rows, write_sources


def make_invoice_line(
    supplier_name, amount, client_id="1", subcategory="Paper", **overrides
):
    return make_invoice(
        supplier_name,
        amount,
        customer_party_id=client_id,
        subcategory_l3_2022=subcategory,
        **overrides
    )


def make_order(supplier_name, created_date, value):
    return {
        "supplier_name_original": supplier_name,
        "po_created_date": created_date,
        "value_po": value,
        "line_currency": "USD",
    }


def make_project(project_id, client_id, subcategory, addressable_spend, **overrides):
    base_row = {
        "projectid": project_id,
        "clientid": client_id,
        "category": "Office",
        "sub_category": subcategory,
    }
    return (
        base_row
        | {"addressable_spend_usd": addressable_spend, "project_status": "Completed"}
        | overrides
    )


def make_participant(project_id, supplier_name, incumbent, award, savings=None):
    award_fields = {
        "incumbent_status": incumbent,
        "award_status": award,
        "total_awarded_spend_usd": 7,
    }
    return {
        "projectid": project_id,
        "orig_supplier_name": supplier_name,
        "project_savings_usd": savings,
        **award_fields,
    }


TABLES = {
    # Invoice lines that pass the data quality checks sum to 100.
    "spend_raw": [
        make_invoice_line("Acme", 50),
        make_invoice_line("ACME", 4, "2"),
        make_invoice_line("Old Bolt", 24),
        make_invoice_line("3M", 11, "2", "Ink"),
        make_invoice_line("Cog", 8, "3", "Pens"),
        make_invoice_line(None, 3),
        make_invoice_line("Acme", 1000, flag_priority="Low"),
    ],
    "supplier_aliases": [
        *[alias("ACME", "Acme")] * 2,
        alias("Old Bolt", "Bolt"),
        alias("Older Bolt", "Old Bolt"),
    ],
    "po_lines": [
        make_order("Acme", "2021-01-31", 1),
        make_order("ACME", "2021-02-01", 10),
        make_order("ACME", "2022-01-01", 100),
        make_order("ACME", None, 1000),
    ],
    "s2c_summary": [
        make_project("1", "1", "Paper", 999),
        make_project("1", "1", "Paper", 100, loaded_at="2022-02-01"),
        make_project("2", "9", "Ink", 50),
        make_project(None, None, None, None),
    ],
    "s2c_detail": [
        make_participant("1", "ACME", 1, 1, 333),
        make_participant("1", "Cog", 0, 0, 10),
        make_participant("2", "Acme", 1, 0, 5),
        make_participant("2", "Cog", None, 1),
        make_participant("3", "Cog", 1, 1, 2),
        make_participant(None, "Cog", 1, 1),
    ],
    "s2c_contact": [{"projectid": "1"}] * 3,
    "supplier_master": [
        {"supplier_name_normalized": name, "category": ""}
        for name in ("Acme", "", "3M", "Dummy")
    ],
}

EXPECTED = {
    jobs.scorecard_spend_bridge: [
        ("UNAVAILABLE", "below_cut", 2, 12),
        ("UNAVAILABLE", "failed_flags", 1, 1000),
        ("UNAVAILABLE", "invalid_name", 1, 11),
        ("UNAVAILABLE", "no_spine_row", 1, 24),
        ("UNAVAILABLE", "no_supplier", 1, 3),
        ("UNAVAILABLE", "reported", 1, 50),
    ],
    jobs.pareto_after_aliases: [
        ("3M", 11, 11, 1, 0),
        ("Acme", 54, 54, 2, 4),
        ("Bolt", 24, 24, 1, 0),
    ],
    jobs.off_contract_spend: [("1", "Paper", 1, 50, 27, 2)],
    jobs.s2c_join_audit: [
        ("1", 2, 2, 3, 18, 343, 333 * 12 + 10 * 6),
        ("3", 0, 1, 0, 1, 2, 2),
    ],
    jobs.s2c_table_shapes: [
        ("joined", 15, 26),
        ("s2c_contact", 3, 5),
        ("s2c_detail", 6, 12),
        ("s2c_summary", 4, 11),
    ],
    jobs.s2c_supplier_counts: [("ACME", 6), ("Acme", 1), ("Cog", 7)],
    jobs.incumbent_retention: [
        ("Office", "retained", 1, 100, 333, 3.33),
        ("Office", "switched", 1, 50, 5, 0.1),
    ],
    jobs.po_monthly_trend: [
        ("Acme", date(2021, 1, 1), 1, 1, 1, None),
        ("Acme", date(2021, 2, 1), 1, 10, 11, None),
        ("Acme", date(2022, 1, 1), 1, 100, 110, 1),
    ],
    jobs.alias_conflicts: [
        ("ACME", 2, 1, False, 3, 3),
        ("Older Bolt", 1, 1, True, 0, 0),
    ],
    jobs.supplier_overview: [
        ("3M", 11, None, None, None, 1),
        ("Acme", 54, 1111, None, 7, 3),
        ("Bolt", 24, None, None, None, 1),
        ("Cog", 8, None, None, 21, 2),
    ],
    jobs.clean_suppliers: [
        (name, *["UNAVAILABLE"] * 3) for name in ("Acme", "UNKNOWN")
    ],
    jobs.sourcing_opportunities: [
        ("2", "Ink", 11, 1, 0.1, 11 * 0.1, 2),
        ("2", "Paper", 4, 1, 1 / 3, 4 / 3, 1),
        ("3", "Pens", 8, 0, None, None, 1),
    ],
    jobs.spend_quality_funnel: [
        ("1", 4, 0, 1, 0, 0, 3, 0, 77, 1000),
        ("2", 2, 0, 0, 0, 0, 2, 0, 15, 0),
        ("3", 1, 0, 0, 0, 0, 1, 0, 8, 0),
    ],
    jobs.client_tail_spend: [
        ("1", 2, 0, 74, 0, 3, 0),
        ("2", 1, 1, 11, 4, 0, 4 / 15),
        ("3", 0, 1, 0, 8, 0, 1),
    ],
    jobs.savings_outlier_projects: [("3", 2, None, "no_summary", 1)],
    jobs.normalize_suppliers: [
        ("po", "ACME", "Acme", True, True, 3),
        ("po", "Acme", "Acme", False, True, 1),
        ("s2c", "ACME", "Acme", True, True, 1),
        ("s2c", "Acme", "Acme", False, True, 1),
        ("s2c", "Cog", "Cog", False, False, 4),
        ("spend", "3M", "3M", False, False, 1),
        ("spend", "ACME", "Acme", True, True, 1),
        ("spend", "Acme", "Acme", False, True, 2),
        ("spend", "Cog", "Cog", False, False, 1),
        ("spend", "Old Bolt", "Bolt", True, True, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    assert rows(job(spark, folder)) == EXPECTED[job]


def test_threshold_sweep_includes_supplier_once_cumulative_share_is_reached(
    spark, folder
):
    po_rows = [*[(0, 0, None)] * 74, *[(1, 3, 3)] * 25, (2, 4, 1)]
    rows_by_source = {"po": po_rows, "pr": [(0, 0, None)] * 100}
    expected = [
        (source, threshold, *row)
        for source in rows_by_source
        for threshold, row in enumerate(rows_by_source[source], start=1)
    ]
    assert rows(jobs.pareto_threshold_sweep(spark, folder)) == expected


def test_each_hierarchy_level_sums_to_grand_total(spark, folder):
    def make_labels(level, depth):
        return ["UNAVAILABLE"] * level + ["ALL"] * (depth - level)

    taxonomy = [(level, make_labels(level, 3), (6, 100, 5, 3)) for level in range(3)]
    leaf_measures = {"Ink": (1, 11, 1, 1), "Paper": (4, 81, 3, 2), "Pens": (1, 8, 1, 1)}
    taxonomy += [
        (3, [*make_labels(2, 2), name], measures)
        for name, measures in leaf_measures.items()
    ]
    expected = [
        (level, geo_level, *labels, *make_labels(geo_level, 2), *measures)
        for level, labels, measures in taxonomy
        for geo_level in range(3)
    ]
    assert rows(jobs.spend_hierarchy_totals(spark, folder)) == sorted(expected)


def test_reports_preserve_large_and_infinite_values(spark, sources):
    def make_requisitions(*values):
        base_rows = [
            {"clientid": "1", "pr_number": name, "supplier_name_original": name}
            for name in "AB"
        ]
        return [row | {"value_pr_usd": value} for row, value in zip(base_rows, values)]

    source_dir = sources(
        pr_header=make_requisitions(1e28, inf), pr_detail=make_requisitions(0.0, 0.0)
    )
    mismatches = rows(
        jobs.pr_reconciliation(spark, source_dir), "header_value", "problem"
    )
    assert mismatches == [(1e28, "value_differs"), (inf, "value_differs")]
    assert rows(jobs.supplier_overview(spark, source_dir), "requested_usd") == [
        (1e28,),
        (inf,),
    ]


def test_savings_realization_compares_year_before_and_after_completion(spark, sources):
    completion_date = date(2022, 1, 1)
    amounts_by_offset = {-366: 1, -365: 20, -1: 300, 0: 4, 364: 50, 365: 600}
    invoice_lines = [
        make_invoice_line("A", amount, invoice_date=completion_date + timedelta(days))
        for days, amount in amounts_by_offset.items()
    ]
    summaries = [
        make_project("1", "1", "Paper", 0, loaded_at="2022-01-01 23:00"),
        make_project("1", "1", "Paper", 0, loaded_at="2022-05-01"),
        make_project("too recent", "1", "Paper", 0, loaded_at="2022-01-03"),
        make_project("unspent", "2", "Paper", 0),
        make_project("blank", "1", " ", 0),
        make_project("open", "1", "Paper", 0, project_status="In Progress"),
    ]
    participants = [
        make_participant("1", "A", 0, 1, 7),
        make_participant("1", "B", 0, 0, 9),
    ]
    source_dir = sources(
        spend_raw=invoice_lines, s2c_summary=summaries, s2c_detail=participants
    )
    assert rows(jobs.savings_realization(spark, source_dir)) == [
        ("1", "1", "Paper", completion_date, 9, 320, 54, 266),
        ("too recent", "1", "Paper", date(2022, 1, 3), None, 304, 650, None),
        ("unspent", "2", "Paper", completion_date, None, 0, 0, None),
    ]


def test_sourcing_funnel_counts_projects_per_stage(spark, sources):
    def make_funnel_row(project_id, supplier_name, invited, participated, award):
        return make_participant(project_id, supplier_name, 0, award) | {
            "rfp_invite_status": invited,
            "participated_status": participated,
        }

    participants = [
        make_funnel_row("1", "Acme", 1, 0, 0),
        make_funnel_row("1", "ACME", 0, 1, 1),
        make_funnel_row("2", "Acme", 1, 1, 2),
    ]
    participants += [
        make_funnel_row("3", "Acme", 1, None, 1),
        make_funnel_row("4", "Acme", 1, 0, 0),
        make_funnel_row("4", "Cog", 0, 1, 1),
    ]
    funnel_df = jobs.sourcing_funnel(
        spark,
        sources(s2c_detail=participants, supplier_aliases=TABLES["supplier_aliases"]),
    )
    assert rows(funnel_df) == [
        ("Acme", 4, 4, 2, 1, 1, 0.5, 0.5),
        ("Cog", 1, 0, 0, 0, 1, None, None),
    ]


def test_savings_outliers_are_reported_and_excluded_from_quartiles(spark, sources):
    project_amounts = {
        "1": (100, 0),
        "2": (100, 50),
        "3": (100, 100),
        "4": (100, 101),
        "5": (0, 1),
    }
    source_dir = sources(
        s2c_summary=[
            make_project(project_id, "1", "Paper", addressable_spend)
            for project_id, (addressable_spend, _) in project_amounts.items()
        ],
        s2c_detail=[
            make_participant(project_id, name, 0, 0, savings)
            for project_id, (_, savings) in project_amounts.items()
            for name in "AAB"
        ],
    )
    assert rows(jobs.savings_benchmarks(spark, source_dir)) == [
        ("Office", "UNAVAILABLE", 4, 1, 0.25, 0.5, 0.75)
    ]
    outliers = rows(jobs.savings_outlier_projects(spark, source_dir))
    assert outliers == [
        ("4", 101, 100, "savings_too_high", 2),
        ("5", 1, 0, "no_addressable", 2),
    ]


def test_fx_coverage_gaps_are_classified_by_reason(spark, sources):
    rates = [
        ("EUR", "2022-01-10", "2", "2022-01-10"),
        ("GBP", "2022-01-10", None, "2022-01-10"),
    ]
    order_dates = {
        "EUR": ["2022-01-05", "2022-02-05", "2022-02-06", None],
        "GBP": ["2022-01-05"],
        "CHF": [None],
    }
    po_lines = [
        make_order("A", day, 5) | {"line_currency": currency, "clientid": 1}
        for currency in order_dates
        for day in order_dates[currency]
    ]
    assert rows(
        jobs.fx_coverage_gaps(spark, sources(po_lines=po_lines, fx_rates=rates))
    ) == [
        ("CHF", "undated", "no_rate", 1, 1, 5),
        ("EUR", "2022-02", "old_rate", 2, 1, 10),
        ("EUR", "undated", "undated_order", 1, 1, 5),
        ("GBP", "2022-01", "null_rate", 1, 1, 5),
    ]


def test_column_profile_distinguishes_null_from_blank_and_counts_code_points(
    spark, sources
):
    values = [(None, nan), ("", None), ("  ", 1.5), ("Zoë", 1.5), ("zoë", 2.0)]
    source_dir = sources(
        pr_detail=[
            {"region": region, "value_pr_usd": value} for region, value in values
        ]
    )
    profile = {
        row[:2]: row[2:] for row in rows(jobs.source_column_profile(spark, source_dir))
    }
    assert profile["pr_detail", "region"] == (5, 1, 4, 2, 3)
    assert profile["pr_detail", "value_pr_usd"] == (5, 2, 2, None, None)
    assert profile["pr_header", "region"] == (0, 0, 0, 0, None)
