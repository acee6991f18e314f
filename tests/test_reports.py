"""Boundary tests for report rules, with manually calculated expected results."""

from datetime import date

from spendloom import jobs
from tests.support import alias, make_invoice, rows


def make_participant(project, name, **statuses):
    return {"projectid": project, "orig_supplier_name": name} | {
        f"{key}_status": v for key, v in statuses.items()
    }


def test_duplicate_invoices_are_detected_within_seven_days(spark, sources):
    def make_dated_invoice(invoice_number, invoice_date, amount=100, **overrides):
        return make_invoice(
            "A",
            amount,
            customer_party_id="1",
            invoice_number=invoice_number,
            invoice_date=invoice_date,
            **overrides,
        )

    lines = [
        make_dated_invoice("first", "2022-01-01"),
        make_dated_invoice("first", "2022-01-01", loaded_at="2022-06-01"),
        make_dated_invoice("in two lines", "2022-01-08", 60),
        make_dated_invoice("in two lines", "2022-01-08", 40),
        make_dated_invoice("too late", "2022-01-16"),
    ]
    duplicates_df = jobs.duplicate_invoices(spark, sources(spend_raw=lines))
    assert rows(duplicates_df) == [
        ("1", "A", "in two lines", date(2022, 1, 8), 100, "first", 7)
    ]


def test_outlier_requires_ten_lines_and_amount_over_twenty_times_median(spark, sources):
    amounts = {
        "judged": [1, 1, 1, 1, 1, 2, 2, 2, 30, "30.000001"],
        "too few": [*[1] * 8, 999, 0, -1, "n/a"],
    }
    source_dir = sources(
        spend_raw=[
            make_invoice(name, amount) for name in amounts for amount in amounts[name]
        ]
    )
    assert rows(jobs.spend_amount_outliers(spark, source_dir)) == [
        ("judged", None, None, 30.000001, 1.5)
    ]


def test_dedup_loss_counts_only_distinct_lines_with_equal_value(spark, sources):
    order = {"supplier_name_original": "A", "clientid": 1, "po_number": "P"}
    values = [(1, 10), (1, 10), (2, 10), (3, 10), (4, 99), (4, 99)]
    source_dir = sources(
        po_lines=[
            order | {"line_number": line, "value_po": value} for line, value in values
        ]
    )
    assert rows(jobs.po_dedup_loss(spark, source_dir)) == [("A", 2, 20, 1)]


def test_lead_time_matches_orders_within_thirty_days_of_requisition(spark, sources):
    completion_times = {
        "at once": "2022-03-31",
        "last chance": "2022-03-01",
        "too early": "2022-02-28 23:59:59",
    }
    headers = [
        {
            "clientid": "7",
            "pr_number": pr_number,
            "supplier_name_original": "A",
            "pr_completion_date": completed_at,
        }
        for pr_number, completed_at in completion_times.items()
    ]
    order = {
        "clientid": 7,
        "supplier_name_original": "A",
        "po_created_date": "2022-03-31",
    }
    source_dir = sources(
        pr_header=headers,
        po_lines=[order | {"po_number": po_number} for po_number in ("P2", "P1", None)],
    )
    expected = [
        ("at once", "P1", 0),
        ("last chance", "P1", 720),
        ("too early", None, None),
    ]
    assert (
        rows(
            jobs.pr_to_po_lead_time(spark, source_dir),
            "pr_number",
            "po_number",
            "lead_hours",
        )
        == expected
    )


def test_reconciliation_tolerates_half_cent_difference(spark, sources):
    def make_requisitions(**values):
        return [
            {"clientid": "1", "pr_number": pr_number, "value_pr_usd": value}
            for pr_number, value in values.items()
        ]

    source_dir = sources(
        pr_header=make_requisitions(near=0.3, far=0.3),
        pr_detail=make_requisitions(near=0.305, far=0.306, lone=1.0),
    )
    problems = rows(jobs.pr_reconciliation(spark, source_dir), "pr_number", "problem")
    assert problems == [("far", "value_differs"), ("lone", "no_header")]


def test_churn_classifies_new_retained_lost_and_returning_suppliers(spark, sources):
    lines = [
        make_invoice("A", 1, customer_party_id="1", invoice_date=f"{year}-06-01")
        for year in (2018, 2019, 2022)
    ]
    expected = [
        (2018, 1, 1, 0, 0, 0),
        (2019, 1, 0, 1, 0, 0),
        (2020, 0, 0, 0, 0, 1),
        (2022, 1, 0, 0, 1, 0),
    ]
    assert (
        rows(jobs.supplier_churn(spark, sources(spend_raw=lines)).drop("client_id"))
        == expected
    )


def test_po_coverage_spans_order_year_and_next_across_supplier_aliases(spark, sources):
    source_dir = sources(
        spend_raw=[
            make_invoice("Acme", 5, customer_party_id="1", invoice_date=f"{y}-06-01")
            for y in range(2020, 2024)
        ],
        po_lines=[
            {
                "clientid": 1,
                "supplier_name_original": "ACME",
                "po_created_date": "2021-12-31",
            }
        ],
        supplier_aliases=[alias("ACME", "Acme")],
    )
    uncovered_spend = rows(
        jobs.po_coverage(spark, source_dir), "invoice_year", "uncovered_spend"
    )
    assert uncovered_spend == [(2020, 5), (2021, 0), (2022, 0), (2023, 5)]


def test_award_is_contested_only_if_another_supplier_bids(spark, sources):
    participants = [
        make_participant("1", "A", participated=1, award=1),
        make_participant("1", "B", participated=0, award=0),
        make_participant("2", "A", award=1),
        make_participant("2", "B", participated=1, award=0),
    ]
    assert rows(jobs.uncontested_awards(spark, sources(s2c_detail=participants))) == [
        ("A", 2, 1, 0.5)
    ]
