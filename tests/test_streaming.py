"""Tests for streaming jobs with late data and live feeds. Failure recovery and SQL parity are tested elsewhere."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.streaming.bursts import OrderBursts
from spendloom.streaming.orders import DailyOrderVolume, OrderDeduplication
from spendloom.streaming.requisitions import LineMatching
from tests.support import arrow_table, at, rows


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one Parquet file per feed to the inbox and returns the inbox path."""
    file_ids = count()

    def write_feed_files(**feeds):
        for feed, new_rows in feeds.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(SOURCE_SCHEMAS[feed], new_rows), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(tmp_path / feed / f"{next(file_ids)}.parquet")
        return str(tmp_path)

    return write_feed_files


def make_order(po_number, created_at, **overrides):
    return {
        "clientid": 1,
        "supplier_name_original": "A",
        "po_number": po_number,
        "po_created_date": created_at,
        **overrides,
    }


def test_running_stream_deduplicates_resent_lines_and_keeps_amendments(spark, deliver):
    job = OrderDeduplication(spark, {})
    line = make_order("P1", None, value_po=10)
    (query,) = job.start(deliver(po_lines=[line, line]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver(po_lines=[line | {"loaded_at": "2030-01-01"}, line | {"value_po": 11}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "value_po") == [(10,), (11,)]


def test_late_line_merges_two_bursts(spark, deliver):
    job = OrderBursts(spark, {})
    order_times = {
        "P1": "2022-01-01 08:00",
        "P2": "2022-01-01 09:00",
        "P3": "2022-01-03 09:00",
        "P4": "2022-01-03 10:00",
    }
    job.catch_up(deliver(po_lines=[make_order(*item) for item in order_times.items()]))
    assert rows(job.result(), "order_count") == [(2,), (2,)]

    job.catch_up(
        deliver(
            po_lines=[
                make_order("P1", "2022-01-02 09:00"),
                make_order("P5", "2022-01-04 10:00:01"),
            ]
        )
    )
    assert rows(job.result()) == [
        (1, "A", at(order_times["P1"]), at(order_times["P4"]), 4, 5)
    ]


def test_late_and_undated_lines_are_quarantined(spark, deliver):
    job = DailyOrderVolume(spark, {})
    lines = [
        make_order("on time", "2021-12-25 00:00"),
        make_order("late", "2021-12-24 23:59"),
        make_order("undated", None),
    ]
    job.catch_up(deliver(po_lines=lines))
    assert rows(job.set_aside.read(), "po_number", "reason") == [
        ("late", "late"),
        ("undated", "undated"),
    ]
    assert rows(job.result(), "on_time_lines", "late_lines", "client_count") == [
        (0, 1, 0),
        (1, 0, 1),
    ]


def test_buffered_rows_match_for_one_week_then_are_evicted_from_state(spark, deliver):
    def make_pr_rows(pr_number, loaded_at):
        return [{"clientid": "1", "pr_number": pr_number, "loaded_at": loaded_at}]

    job = LineMatching(spark, {})
    job.catch_up(
        deliver(
            pr_header=make_pr_rows("R1", "2022-01-01"),
            pr_detail=make_pr_rows("R2", "2022-01-01"),
        )
    )
    later_lines = (
        make_pr_rows("R1", "2022-01-08")
        + make_pr_rows("R1", "2022-01-08 01:00")
        + make_pr_rows("R3", "2022-06-01")
    )
    job.catch_up(
        deliver(
            pr_header=make_pr_rows("R2", "2022-01-08")
            + make_pr_rows("R4", "2022-06-01"),
            pr_detail=later_lines,
        )
    )
    (query,) = job.start(deliver(pr_header=make_pr_rows("R3", "2022-06-02")))
    query.awaitTermination()

    assert rows(job.result(), "pr_number") == [("R1",), ("R2",), ("R3",)]
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 2 * job.lanes + 3

    job.catch_up(deliver(pr_detail=make_pr_rows("R4", "2022-06-03")))
    assert rows(job.result(), "pr_number")[-1] == ("R4",)


@pytest.mark.parametrize(
    "disorder_hours, set_aside", [(24, [("R1",), ("R2",)]), (24 * 365, [])]
)
def test_row_behind_watermark_is_recorded_and_still_matched(
    spark, deliver, disorder_hours, set_aside
):
    def make_pr_rows(pr_number, loaded_at):
        return [{"clientid": "1", "pr_number": pr_number, "loaded_at": loaded_at}]

    job = LineMatching(spark, {}, disorder_hours=disorder_hours)
    job.catch_up(
        deliver(
            pr_header=make_pr_rows("R1", "2022-01-01")
            + make_pr_rows("H", "2022-06-01"),
            pr_detail=make_pr_rows("L", "2022-06-01"),
        )
    )
    job.catch_up(deliver(pr_detail=make_pr_rows("L", "2022-06-02")))
    job.catch_up(
        deliver(
            pr_detail=make_pr_rows("R1", "2022-01-02")
            + make_pr_rows("R2", "2022-05-29")
        )
    )
    assert rows(job.result(), "pr_number") == [("R1",)]
    assert (
        rows(job.set_aside.read(), "pr_number") if job.set_aside.exists() else []
    ) == set_aside

    # This header arrives on time, but its matching line arrived late.
    job.catch_up(deliver(pr_header=make_pr_rows("R2", "2022-06-03")))
    assert rows(job.result(), "pr_number") == [("R1",), ("R2",)]


def test_file_with_old_modification_time_is_ingested(spark, deliver, tmp_path):
    job = OrderDeduplication(spark, {})
    job.catch_up(deliver(po_lines=[make_order("P1", None)]))
    inbox = deliver(po_lines=[make_order("P2", None)])
    os.utime(tmp_path / "po_lines" / "1.parquet", (1e9, 1e9))
    job.catch_up(inbox)
    assert rows(job.result(), "po_number") == [("P1",), ("P2",)]


def test_lane_count_is_fixed_by_initial_state_partitions(spark, tmp_path):
    first_job = LineMatching(spark, {}, str(tmp_path))
    restarted_job = LineMatching(spark, {}, str(tmp_path))
    first_job.state_partitions, restarted_job.state_partitions = 900, 4
    assert first_job.lanes == restarted_job.lanes == 30


def test_micro_batch_prunes_month_partitions_and_cleans_up_intermediate_files(
    spark, deliver
):
    job = OrderBursts(spark, {})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    steps_before = set(checkpoint_dir.glob("*/step*"))
    job.catch_up(
        deliver(
            po_lines=[make_order("P1", "2021-01-05"), make_order("P2", "2022-06-05")]
        )
    )
    # Corrupt the later month's partition so that the next batch fails if it reads it.
    (june_file,) = Path(job.order_days.location).glob(
        f"*/month={2022 * 12 + 5}/*.parquet"
    )
    june_file.write_bytes(b"unreadable")
    job.catch_up(deliver(po_lines=[make_order("P3", "2021-01-05 10:00")]))
    assert rows(job.result(), "order_count") == [(2,)]
    assert set(checkpoint_dir.glob("*/step*")) == steps_before
