"""Tests for scorecard rules against manually calculated results, and for refresh failure recovery."""

from math import inf
from pathlib import Path
from threading import Event

import pytest

from spendloom.columns import NAME
from spendloom.jobs import (
    full_refresh,
    refresh_catalog,
    scorecard_shortlist,
    spend_facts,
    supplier_scorecard,
)
from spendloom.plans.scorecard.assembly import build_scorecard
from spendloom.plans.scorecard.sourcing import measure_sourcing
from spendloom.plans.staging.facts import STAGED_TABLES, derive_facts
from spendloom.sources.expectations import DataQualityError, read_findings
from spendloom.sources.readers import MissingColumnsError, read_sources
from spendloom.sources.tables import Table
from tests.support import (
    alias,
    assert_matches_specification,
    make_df,
    make_invoice,
    rows,
    stopped_at,
)

PROJECT_COLUMNS = (
    "projectid",
    "clientid",
    "incumbent_status",
    "award_status",
    "rfp_invite_status",
    "total_spend_project_usd",
    "addressable_spend_usd",
    "project_savings_usd",
)
PROJECTS = [
    ("1", "a", 1, 1, 1, 200, 100, 10),
    ("1", "a", 1, 1, 1, 200, 100, 10),
    ("2", "a", 1, 0, 1, 100, 0, 5),
    ("3", "b", 0, 1, 0, 100, 50, 60),
    ("4", "b", None, 1, 0, 200, 150, 15),
]
ORDER = {
    NAME: "Twice",
    "supplier_name_original": "Twice",
    "country": "Otherland",
    "clientid": 1,
    "po_number": "P",
}
STAGED_ROWS = {
    "s2c_facts": [
        *(
            {"supplier_name": "Sourced", **dict(zip(PROJECT_COLUMNS, project))}
            for project in PROJECTS
        ),
        {
            "supplier_name": "Hopeful",
            "projectid": "1",
            "rfp_invite_status": 1,
            "award_status": 0,
        },
    ],
    "spend_facts": [
        {NAME: "Unpriced"},
        *[{NAME: "Twice", "spend": 10.0, "country": "Homeland"}] * 2,
        *(
            {NAME: name, "spend": 1.0}
            for name in ("", "UNKNOWN", "3M", "Dummy", "Old Name")
        ),
    ],
    "po_facts": [
        *[ORDER | {"value_po": 10.0}] * 2,
        ORDER | {"value_po": 7.0, "value_po_converted": 0.0},
    ],
    "pr_facts": [],
}


@pytest.fixture(scope="module")
def staged(spark):
    tables = {
        name: make_df(spark, STAGED_TABLES[name].schema, STAGED_ROWS[name])
        for name in STAGED_TABLES
    }
    tables["supplier_aliases"] = make_df(
        spark, "supplier_aliases", [alias("Old Name", "New Name")]
    )
    return tables | {"supplier_master": make_df(spark, "supplier_master", [])}


@pytest.fixture(scope="module")
def published(spark, staged):
    return supplier_scorecard(spark, staged)


@pytest.fixture(scope="module")
def card(published):
    """Return a function that selects the given columns from a supplier's scorecard rows."""
    table = published.toArrow()
    return lambda name, *columns: [
        row[1:] for row in rows(table, NAME, *columns) if row[0] == name
    ]


def test_sourcing_metrics_sum_duplicate_rows_but_count_distinct_projects(card):
    expected = {
        "number_of_projects_s2c": 4,
        "number_of_clients_projects_exec_s2c": 2,
        "total_spend_s2c": 800,
        "percentage_savings_s2c": 0.25,
        "average_addressable_spend_per_project_s2c": 100,
        "awarded_invited_supplier_percentage_s2c": 1.5,
        "is_outlier": False,
    }
    assert card("Sourced", *expected) == [tuple(expected.values())]


@pytest.mark.parametrize(
    "projects, savings, outlier, expected",
    [
        ("incumbent", "incumbent_supplier", "incumbent", (2, 0.125, False)),
        (
            "incumbent_awarded",
            "incumbent_awarded",
            "incumbent_awarded",
            (1, 0.1, False),
        ),
        (
            "incumbent_unawarded",
            "incumbent_unawarded",
            "incumbent_unawarded",
            (1, None, True),
        ),
        ("unincumbent", "unincumbent_supplier", "unincumbent", (1, 1.2, True)),
        (
            "unincumbent_unwarded",
            "unincumbent_unawarded",
            "unincumbent_unawarded",
            (None, None, None),
        ),
    ],
)
def test_cohorts_distinguish_null_from_zero(card, projects, savings, outlier, expected):
    columns = (
        f"{projects}_projects_num_s2c",
        f"{savings}_spend_percentage_s2c",
        f"is_{outlier}_outlier",
    )
    assert card("Sourced", *columns) == [expected]


def test_award_rate_is_null_for_supplier_without_awards(card):
    assert card(
        "Hopeful", "invited_projects_num_s2c", "awarded_invited_supplier_percentage_s2c"
    ) == [(None, None)]


def test_missing_amount_is_zero_but_missing_source_is_null(card):
    columns = (
        "total_spend",
        "spend_invoice_num",
        "average_spend_per_client_num",
        "total_spend_s2c",
        "is_outlier",
    )
    assert card("Unpriced", *columns) == [(0, 1, None, None, False)]


def test_orders_are_deduplicated_and_presence_flags_ignore_dimensions(card):
    columns = "country", "cumulative_spend", "is_in_spend", "is_in_p2ppo", "is_in_s2c"
    assert card("Twice", *columns) == [
        ("Homeland", 20, True, True, False),
        ("Otherland", 10, True, True, False),
    ]


def test_names_are_cleaned_after_aggregation(card):
    assert card("UNKNOWN", "total_spend") == [(1,), (1,)]
    assert card("New Name", "is_normalized", "total_spend") == [(True, None)]
    assert card("3M") == card("Dummy") == card("Old Name") == []


def test_build_scorecard_accepts_custom_supplier_lists_and_name_rules(spark, staged):
    supplier_lists = {
        "spend": staged["spend_facts"].filter(f"{NAME} IN ('3M', 'Dummy', 'Twice')")
    }
    lookup_tables = staged["supplier_aliases"], staged["supplier_master"]
    scorecard_df = build_scorecard(
        staged,
        *lookup_tables,
        lists=supplier_lists,
        blocklist=["twice"],
        letters_only=False,
    )
    assert rows(scorecard_df.select(NAME, "total_spend")) == [("3M", 1), ("Dummy", 1)]


def test_shortlist_reads_published_scorecard(spark, published):
    shortlist_df = scorecard_shortlist(spark, {"supplier_scorecard": published}, size=1)
    top_supplier_by_country = {
        "Homeland": "Twice",
        "Otherland": "Twice",
        "UNAVAILABLE": "Sourced",
    }
    assert rows(shortlist_df, "country", NAME) == list(top_supplier_by_country.items())


def test_non_finite_totals_are_nulled_and_reported_or_fail_in_strict_mode(
    spark, staged, tmp_path, caplog
):
    values = {
        "Endless": [inf],
        "Both Ways": [inf, -inf],
        "Overflowing": [1e308, 1.1e308],
        "Twice": [-inf],
        "Fine": [1],
    }
    requisitions = [
        {
            NAME: name,
            "supplier_name_original": name,
            "country": "Homeland",
            "value_pr_usd": value,
        }
        for name in values
        for value in values[name]
    ]
    tables = staged | {
        "pr_facts": make_df(spark, STAGED_TABLES["pr_facts"].schema, requisitions)
    }
    scorecard_df = supplier_scorecard(spark, tables, str(tmp_path)).filter(
        "country = 'Homeland'"
    )
    expected = [
        ("Both Ways", None, 0),
        ("Endless", None, 0),
        ("Fine", 1, 1),
        ("Overflowing", None, 0),
    ]
    assert rows(scorecard_df, NAME, "total_pr_value_num_p2p", "cumulative_spend") == [
        *expected,
        ("Twice", None, 20),
    ]

    table = Table(spark, tmp_path)
    (withheld_finding,) = [
        finding
        for finding in read_findings(table)
        if finding.row_count and finding.action != "warn"
    ]
    assert withheld_finding[:4] == (
        "non_finite_total_pr_value_num_p2p",
        "withhold",
        4,
        "Both Ways",
    )
    assert "value_pr_usd in pr_header or pr_detail" in caplog.text

    previous_version = table.latest()
    with pytest.raises(
        DataQualityError, match="total_pr_value_num_p2p in 4 rows, such as 'Both Ways'"
    ):
        supplier_scorecard(spark, tables, str(tmp_path), strict=True)
    assert table.latest() == previous_version


def test_staging_overwrites_entire_table(spark, sources, tmp_path):
    for top_supplier in ("A", "B"):
        spend_facts(
            spark,
            sources(spend_raw=[make_invoice(top_supplier, 80), make_invoice("C", 20)]),
            str(tmp_path),
        )
    assert rows(Table(spark, tmp_path).read(), NAME, "spend_percentage") == [("B", 80)]


def test_refresh_validates_all_sources_before_writing(spark, awkward, tmp_path):
    tables = read_sources(spark, awkward)
    tables["supplier_master"] = tables["supplier_master"].drop("category")
    with pytest.raises(MissingColumnsError):
        full_refresh(spark, tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_refresh_computes_metrics_concurrently_with_staging(
    spark, sources, monkeypatch
):
    metrics_started = Event()

    def stage_invoices_last(session, raw_tables, name):
        assert name != "spend_facts" or metrics_started.wait(timeout=120)
        return derive_facts(session, raw_tables, name)

    def signal_and_measure(s2c_facts):
        metrics_started.set()
        return measure_sourcing(s2c_facts)

    monkeypatch.setattr(
        "spendloom.plans.scorecard.refresh.derive_facts", stage_invoices_last
    )
    monkeypatch.setattr(
        "spendloom.plans.scorecard.assembly.measure_sourcing", signal_and_measure
    )
    source_dir = sources(spend_raw=[make_invoice("A", 80), make_invoice("B", 20)])
    assert_matches_specification(
        full_refresh(spark, source_dir), source_dir, "full_refresh"
    )


def test_interrupted_refresh_resumes_without_rebuilding_completed_tables(
    spark, sources, awkward, tmp_path
):
    target = str(tmp_path)
    full_refresh(
        spark,
        sources(spend_raw=[make_invoice("Older", 80), make_invoice("C", 20)]),
        target,
    )
    with stopped_at(f"{target}/po_facts", "refresh-2", written=False):
        full_refresh(spark, awkward, target)
    assert rows(Table(spark, f"{target}/supplier_scorecard").read(), NAME) == [
        ("Older",)
    ]

    assert_matches_specification(
        full_refresh(spark, awkward, target), awkward, "full_refresh"
    )
    assert [len(list(table_dir.iterdir())) for table_dir in Path(target).iterdir()] == [
        2
    ] * 5


def test_restart_rebuilds_only_tables_with_changed_sources(spark, sources, tmp_path):
    target = str(tmp_path)
    source_dir = sources(spend_raw=[make_invoice("Old", 80), make_invoice("C", 20)])
    with stopped_at(f"{target}/supplier_scorecard", "refresh", written=False):
        full_refresh(spark, source_dir, target)
    updated_dir = sources(spend_raw=[make_invoice("New", 80), make_invoice("C", 20)])
    Path(source_dir, "spend_raw.parquet").write_bytes(
        Path(updated_dir, "spend_raw.parquet").read_bytes()
    )
    with stopped_at(f"{target}/supplier_scorecard", "refresh", written=True):
        full_refresh(spark, source_dir, target)
    full_refresh(spark, source_dir, target)
    assert rows(Table(spark, f"{target}/supplier_scorecard").read(), NAME) == [("New",)]
    version_counts = {
        table_dir.name: len(list(table_dir.iterdir()))
        for table_dir in tmp_path.iterdir()
    }
    assert version_counts == dict.fromkeys(
        [*STAGED_TABLES, "supplier_scorecard"], 1
    ) | {"spend_facts": 2}


def test_catalog_entries_are_replaced_on_each_successful_refresh(
    spark, sources, tmp_path
):
    def publish(top_supplier):
        tables = read_sources(
            spark,
            sources(spend_raw=[make_invoice(top_supplier, 80), make_invoice("C", 20)]),
        )
        refresh_catalog(spark, tables, str(tmp_path), "nightly")

    def read_supplier_names():
        return [
            rows(spark.sql(f"SELECT {NAME} FROM nightly.{name}"))
            for name in ("spend_facts", "supplier_scorecard")
        ]

    spark.sql("CREATE NAMESPACE nightly")
    for name in ("spend_facts", "bystander"):
        spark.range(1).write.saveAsTable(f"nightly.{name}")
    spark.sql("CREATE VIEW nightly.po_facts AS SELECT 1")
    publish("A")
    with stopped_at(f"{tmp_path}/supplier_scorecard", "refresh", written=False):
        publish("B")
    assert read_supplier_names() == [[("A",)]] * 2
    publish("B")
    assert read_supplier_names() == [[("B",)]] * 2
    assert (
        rows(spark.table("nightly.po_facts")),
        rows(spark.table("nightly.bystander")),
    ) == ([], [(0,)])
