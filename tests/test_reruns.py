"""Tests for rerunning loads and streams against an existing target after an interruption or a source change."""

from pathlib import Path
from uuid import uuid4
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from spendloom import jobs
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_matches_specification,
    at,
    run_cases_concurrently,
    stopped_at,
    write_sources,
)

# Aliases and FX rates are held constant because streamed rows keep the values that were known at ingestion time.
INCREMENTAL_TABLES = [
    "spend_raw",
    "po_lines",
    "pr_header",
    "pr_detail",
    "s2c_summary",
    "s2c_detail",
]
MID_YEAR = "2022-03-13 02:30"
AMID_THE_LATE_LOAD = "2024-03-01"

# Each case: job name, initial source cutoff, table and label of the write to fail at, and whether that write completes.
CASES = [
    ("stream_po_bursts", MID_YEAR, "/order_days", "batch-1", True),
    ("stream_pr_line_match", MID_YEAR, "/pairs", "batch-1", True),
    ("stream_spend_metrics", MID_YEAR, "/totals", "batch-1", False),
    ("stream_spend_metrics", MID_YEAR, "/totals", "batch-1", True),
    ("stream_po_dedup", MID_YEAR, "/deliveries", "batch-1", True),
    ("stream_pr_pareto", MID_YEAR, "/counts", "batch-1", True),
    ("stream_po_conversion", MID_YEAR, "/lines", "batch-1", True),
    ("stream_po_daily_volume", MID_YEAR, "/set_aside", "batch-1", True),
    ("stream_source_presence", MID_YEAR, "/register", "batch-1", False),
    ("po_lines_upsert", MID_YEAR, "/quarantine", "load-000001-2022", True),
    ("spend_cut_incremental", MID_YEAR, "/totals", "load-000001-2022", True),
    ("project_status_history", MID_YEAR, "", "load-000001-2022", True),
    ("stream_po_dedup", MID_YEAR, None, None, None),
    ("spend_cut_incremental", MID_YEAR, None, None, None),
    ("po_month_backfill", MID_YEAR, None, None, None),
    ("po_month_backfill", AMID_THE_LATE_LOAD, None, None, None),
]

# Successive source snapshots, as predicates on a row and a hash shared by its duplicates. Each drops rows from the last.
# They cover an out-of-order batch, new rows in already ingested hours, and backdated rows alongside expired ones.
SNAPSHOT_FILTERS = [
    lambda row, row_hash: row["loaded_at"] >= at(MID_YEAR) and row_hash % 2 == 0,
    lambda row, row_hash: row["loaded_at"] < at(MID_YEAR) and row_hash % 3 > 0,
    lambda row, row_hash: (
        row_hash % 2 == 1 if row["loaded_at"] >= at(MID_YEAR) else row_hash % 3 < 2
    ),
]
SNAPSHOT_CASES = [(name,) for name in dict.fromkeys(case[0] for case in CASES)]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")
    tables = generate_edge_case_rows(seed=1)

    def write_filtered_sources(predicate):
        filtered_tables = {
            name: [row for row in tables[name] if predicate(row, hash_row(row))]
            for name in INCREMENTAL_TABLES
        }
        return write_sources(
            tmp_path_factory.mktemp("sources"), tables | filtered_tables
        )

    def write_sources_until(cutoff):
        return write_filtered_sources(lambda row, _: row["loaded_at"] <= cutoff)

    dirs_by_cutoff = {
        cutoff: write_sources_until(at(cutoff))
        for cutoff in (MID_YEAR, AMID_THE_LATE_LOAD)
    }
    full_source_dir = write_sources_until(at("2100-01-01"))
    *earlier_snapshots, last_snapshot = map(write_filtered_sources, SNAPSHOT_FILTERS)

    def check_rerun(job_name, cutoff=None, table=None, label=None, written=None):
        job = getattr(jobs, job_name)
        session = spark.newSession()
        target = f"{root}/{uuid4().hex}"
        if label:
            with stopped_at(target + table, label, written=written):
                job(session, dirs_by_cutoff[cutoff], target)
        else:
            for source_dir in [dirs_by_cutoff[cutoff]] if cutoff else earlier_snapshots:
                job(session, source_dir, target)
        latest_source_dir = full_source_dir if cutoff else last_snapshot
        job(session, latest_source_dir, target)
        files_before = set(Path(target).rglob("*.parquet"))
        assert_matches_specification(
            job(session, latest_source_dir, target), full_source_dir, job_name
        )
        assert set(Path(target).rglob("*.parquet")) == files_before
        for feed in Path(target).glob("inbox/*"):
            assert sum(
                pq.read_metadata(file).num_rows for file in feed.rglob("*.parquet")
            ) == len(tables[feed.name])
        assert label or not list(Path(target).rglob("scans/*"))

    yield from run_cases_concurrently(request, check_rerun)


def hash_row(row):
    return crc32(
        repr([value for value in row.values() if isinstance(value, str)]).encode()
    )


@pytest.mark.parametrize("case", SNAPSHOT_CASES, ids=lambda case: case[0])
def test_incremental_runs_on_changing_snapshots_match_full_load(checks, case):
    checks[case].result()


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_rerun_with_new_source_rows_matches_full_load(checks, case):
    checks[case].result()
