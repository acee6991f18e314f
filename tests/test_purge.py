"""Tests for purging removed clients: client selection, failure recovery and superseded table versions."""

import shutil
from pathlib import Path

import pytest

from spendloom.loads.purge import (
    OWNER_KEYS,
    ErasedRowsRemainError,
    Purge,
    removed_client_purge,
    find_removed_clients,
)
from tests.support import at, make_df, rows, stopped_at


def make_client_status(client, flag, day=1):
    return {
        "customer_party_id": client,
        "flag_removed_clients": flag,
        "loaded_at": f"2022-01-{day:02d} 00:00",
    }


# Only clients 1 and 04 are removed. 2 was reinstated, 3 has both flags in its latest load, and 5 has no exact flag match.
CLIENT_STATUSES = [
    *(
        make_client_status("1", "Retained"),
        make_client_status("1", "Removed", 2),
        make_client_status("1", None, 3),
        make_client_status("04", "Removed"),
    ),
    *(
        make_client_status("2", "Removed"),
        make_client_status("2", "Retained", 2),
        make_client_status("3", "Removed"),
        make_client_status("3", "Retained"),
    ),
    *(make_client_status("5", "removed"), make_client_status(None, "Removed")),
]
PROJECTS = [
    ("own", "1"),
    ("own", "04"),
    ("shared", "1"),
    ("shared", "2"),
    ("open", "1"),
    ("open", None),
    (None, "1"),
]
TABLES = {
    "spend_raw": CLIENT_STATUSES,
    "po_lines": [{"clientid": client} for client in (1, 1, 4, 4, None)],
    "pr_header": [{"clientid": client} for client in ("1", "04", "4", "1 ")],
    "s2c_summary": [
        {"projectid": project, "clientid": client} for project, client in PROJECTS
    ],
    "s2c_detail": [
        {"projectid": project}
        for project in ("own", "own", "shared", "open", "unknown", None)
    ],
    "s2c_contact": [{"projectid": project} for project in ("own", "shared")],
}
EXPECTED_COUNTS = [
    ("po_lines", 2, 3, 1, 1),
    ("pr_detail", 0, 0, 0, 0),
    ("pr_header", 2, 2, 2, 2),
    ("s2c_contact", 1, 1, 1, 1),
    ("s2c_detail", 2, 4, 1, 3),
    ("s2c_summary", 5, 2, 2, 1),
    ("spend_raw", 4, 6, 2, 3),
]


def test_interrupted_purge_resumes_and_rerun_is_idempotent(spark, sources, tmp_path):
    source_dir = sources(**TABLES)
    target = str(tmp_path)
    with stopped_at(f"{target}/po_lines", "purge", written=False):
        removed_client_purge(spark, source_dir, target)
    purge = Purge(spark, target)
    assert not purge.copies["po_lines"].exists() and not purge.finished.exists()
    assert rows(removed_client_purge(spark, source_dir, target)) == EXPECTED_COUNTS
    assert rows(purge.clients.read()) == [
        ("04", at("2022-01-01")),
        ("1", at("2022-01-02")),
    ]
    assert rows(purge.copies["po_lines"].read(), "clientid") == [(None,), (4,), (4,)]

    files_before = set(tmp_path.rglob("*"))
    assert rows(removed_client_purge(spark, source_dir, target)) == EXPECTED_COUNTS
    assert set(tmp_path.rglob("*")) == files_before


def test_in_place_purge_resumes_after_identifying_rows_are_deleted(spark, tmp_path):
    purge = Purge(spark, str(tmp_path))
    for name, table in purge.copies.items():
        table.replace(make_df(spark, name, TABLES.get(name, [])).coalesce(1))
    locations = {
        name: f"published:{table.location}" for name, table in purge.copies.items()
    }
    with stopped_at(f"{tmp_path}/s2c_contact", "purge", written=False):
        purge.run(locations)
    assert rows(purge.copies["s2c_summary"].read(), "projectid") == [
        ("open",),
        ("shared",),
    ]

    with pytest.raises(ErasedRowsRemainError) as exc_info:
        purge.run(locations)
    assert rows(purge.copies["s2c_contact"].read(), "projectid") == [("shared",)]
    assert exc_info.value.folders == [
        f"{tmp_path}/{name}/00000001-snapshot" for name in OWNER_KEYS if name in TABLES
    ]
    assert (
        all(Path(folder).exists() for folder in exc_info.value.folders)
        and not purge.finished.exists()
    )

    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert rows(purge.run(locations)) == [
        (name, 0, retained_rows, 0, retained_ids)
        for name, _, retained_rows, _, retained_ids in EXPECTED_COUNTS
    ]


def test_logged_client_is_reinstated_only_if_retained_at_or_after_removal(spark):
    removal_log_df = make_df(
        spark,
        "client string, removed_at timestamp_ntz",
        [(client, at("2022-01-02")) for client in "abcd"],
    )
    invoices_df = make_df(
        spark,
        "spend_raw",
        [
            make_client_status(client, "Retained", day)
            for day, client in enumerate("abc", 1)
        ],
    )
    assert rows(find_removed_clients(invoices_df, removal_log_df), "client") == [
        ("a",),
        ("d",),
    ]
