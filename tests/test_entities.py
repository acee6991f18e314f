"""Tests for supplier entity resolution. All companies, misspellings, payee numbers and addresses are fictional."""

from collections import defaultdict

import pytest

from spendloom.jobs import supplier_entity_resolution
from spendloom.models.entities import assign_stable_ids
from spendloom.sources.tables import Table
from tests.support import alias, make_df, rows

RAW_SUPPLIER_NAMES = [
    "BOLT WORKS LTD",
    "Blot Works",
    "Bolt Wor.",
    "Bolt Works North",
    "Cog Sup.",
    "Depot 12",
    "Depot 13",
    "N/A",
    "",
    None,
    "ACME LTD.",
    "Acme",
    "Dummyworks Mannequins",
]
PAYEES = [
    ("Flux Tools", "V1"),
    ("Flux Tools", "V1"),
    ("Flux Toosl", "V1"),
    ("Gale Tools", "V1"),
    ("Dummy Payee", "V1"),
]
PROJECT_SUPPLIERS = [
    ("1", "Halo Audit"),
    ("1", "Halo Audit"),
    ("2", "Halo Audit Partners"),
    ("2", "Gale Tools"),
]
MASTER = {
    "Bolt Works": "Parts",
    "Cog Supply": "Parts",
    "Cog Support": None,
    "Depot 12": None,
    "Old Mill": "Paper",
}
MASTER |= {"Acme Ltd": "Paper", "Acme GmbH": "Freight"}
ALIASES = [
    ("Old Mill", "New Mill"),
    ("COG", "Cog Supply"),
    ("COG", "Cog Support"),
    ("N/A", "Bolt Works"),
    (None, "Bolt Works"),
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    tables = {
        "po_lines": [{"supplier_name_original": name} for name in RAW_SUPPLIER_NAMES],
        "pr_header": [
            {"supplier_name_original": name, "supplier_id": payee}
            for name, payee in PAYEES
        ],
        "s2c_detail": [
            {"projectid": project, "orig_supplier_name": name}
            for project, name in PROJECT_SUPPLIERS
        ],
        "s2c_contact": [
            {"projectid": project, "supplier_contact_email": " Ann@Halo.example"}
            for project in "12"
        ],
        "supplier_master": [
            {"supplier_name_normalized": name, "category": category}
            for name, category in MASTER.items()
        ],
        "supplier_aliases": [alias(*pair) for pair in ALIASES],
        "spend_raw": [],
        "pr_detail": [],
    }
    target = str(tmp_path_factory.mktemp("companies"))
    sources = {name: make_df(spark, name, data) for name, data in tables.items()}
    companies = supplier_entity_resolution(spark, sources, target)
    return companies, Table(spark, f"{target}/crosswalk").read()


def test_name_variants_are_merged_only_with_match_evidence(resolved):
    companies, crosswalk = resolved
    variants_by_company = defaultdict(set)
    for company, variant in rows(
        companies.join(crosswalk, "company_id"), "company_name", "supplier_name"
    ):
        variants_by_company[company].add(variant)
    singletons = [
        "Bolt Works North",
        "COG",
        "Cog Sup.",
        "Cog Supply",
        "Cog Support",
        "Depot 12",
        "Depot 13",
        "Gale Tools",
    ]
    singletons += ["Acme", "Acme GmbH", "Dummyworks Mannequins"]
    assert variants_by_company == {
        "Bolt Works": {"Bolt Works", "BOLT WORKS LTD", "Blot Works", "Bolt Wor."},
        "Acme Ltd": {"Acme Ltd", "ACME LTD."},
        "New Mill": {"New Mill", "Old Mill"},
        "Flux Tools": {"Flux Tools", "Flux Toosl"},
        "Halo Audit": {"Halo Audit", "Halo Audit Partners"},
        **{name: {name} for name in singletons},
    }


def test_placeholder_names_stay_in_crosswalk_with_reason(resolved):
    unresolved = rows(
        resolved[1].filter("company_id IS NULL"), "supplier_name", "stand_in"
    )
    assert unresolved == [
        ("", "blank"),
        ("Dummy Payee", "placeholder"),
        ("N/A", "placeholder"),
    ]


def test_company_records_include_taxonomy_payees_and_contacts(resolved):
    columns = (
        "company_name",
        "category",
        "source_rows",
        "is_in_master",
        "main_payee_number",
        "main_contact",
    )
    records = {name: rest for name, *rest in rows(resolved[0], *columns)}
    assert records["New Mill"] == ["Paper", 0, True, None, None]
    assert records["Gale Tools"] == ["UNAVAILABLE", 2, False, "V1", None]
    assert records["Halo Audit"] == ["UNAVAILABLE", 3, False, None, "ann@halo.example"]


def test_ids_are_stable_across_relabelling_splits_and_merges(spark, tmp_path):
    crosswalk = Table(spark, tmp_path)
    previous_ids = {"a1": "A", "a2": "A", "b": "B", "c": "C"}
    crosswalk.replace(
        make_df(spark, "supplier_name string, company_id string", previous_ids.items())
    )
    clusters = [
        ("a1", "kept", 9),
        ("new", "kept", 99),
        ("a2", "split off", 1),
        ("b", "merged", 1),
        ("c", "merged", 5),
    ]
    ids = dict(
        rows(
            assign_stable_ids(
                make_df(
                    spark,
                    "supplier_name string, company string, source_rows int",
                    clusters,
                ),
                crosswalk,
            )
        )
    )
    assert (ids["kept"], ids["merged"]) == ("A", "C")
    assert ids["split off"] not in previous_ids.values()
