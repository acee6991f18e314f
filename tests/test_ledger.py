"""Each source row is ingested exactly once, however the source changes, and reruns read only changed data."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendloom import jobs
from spendloom.loads.batches import SourceChangedError, apply_new_loads
from spendloom.plans.scorecard import refresh
from spendloom.sources.readers import (
    Feed,
    get_source_locations,
    open_feed,
    source_state,
)
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.sinks import export
from spendloom.sources.tables import KeyedTable, Table
from tests.support import arrow_table, make_df, make_invoice, rows, stopped_at


def make_rate(currency, loaded):
    return {"from_cur": currency, "loaded_at": loaded}


def write_rates(path, *rates):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SOURCE_SCHEMAS["fx_rates"], rates), path)


def corrupt_file(path):
    """Corrupt a file so that any later read fails, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def create_table(spark, request):
    """Provide a function that registers a rates folder as a Parquet table with any extra columns and returns its name."""

    def create(folder, extra_columns="", partition_clause=""):
        name = f"rates_{abs(hash(request.node.name))}"
        columns = SOURCE_SCHEMAS["fx_rates"] + extra_columns
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION '{folder}'"
        )
        return name

    return create


@pytest.fixture
def take(spark, tmp_path):
    """Provide a function that ingests rates from rows or a location and returns the currencies in each new load."""

    def ingest(source):
        df_or_location = (
            make_df(spark, "fx_rates", source)
            if isinstance(source, list)
            else str(source)
        )
        loads = []
        feed = open_feed(spark, {"fx_rates": df_or_location}, "fx_rates")
        apply_new_loads(
            feed,
            f"{tmp_path}/target",
            lambda load: loads.append(rows(load.rows, "from_cur")),
        )
        return ["".join(currency for (currency,) in load) for load in loads]

    return ingest


def test_late_tied_and_backdated_rows_are_ingested_exactly_once(take):
    a = make_rate("a", "2023-01-05")
    b = make_rate("b", "2023-03-01")
    c = make_rate("c", "2023-03-01")
    assert take([]) == [""]
    assert take([a, b]) == ["ab"]
    # One row expired and another arrived in the latest hour, so the total row count is unchanged.
    assert take([b, c]) == ["c"]
    assert take([make_rate("d", "2022-06-01"), make_rate("e", "2023-01-05 00:30")]) == [
        "d",
        "e",
    ]
    # When rows reappear, only duplicates beyond the count already ingested are new.
    assert take([a, b, b, b, c]) == ["bb"]
    assert take([a, b, b]) == take([]) == []


def test_moving_value_to_null_column_creates_distinct_row(spark, tmp_path):
    for column in ("location_region", "location_country"):
        inputs = {"spend_raw": make_df(spark, "spend_raw", [{column: "x"}])}
        assert rows(
            jobs.source_archive(spark, inputs, str(tmp_path)), "rows_added"
        ) == [(1,)]


def test_files_in_manifest_are_reread_only_if_their_hour_buckets_change(take, tmp_path):
    folder = tmp_path / "rates with spaces"
    write_rates(folder / "1.parquet", make_rate("a", "2022-01-01"))
    write_rates(folder / "2.parquet", make_rate("b", "2022-02-01"))
    assert take(folder) == ["ab"]

    corrupt_file(folder / "2.parquet")
    assert take(folder) == []
    write_rates(
        folder / "3.parquet", make_rate("a", "2022-01-01"), make_rate("c", "2021-01-01")
    )
    assert take(folder) == ["c", "a"]


def test_catalog_table_scan_reads_only_externally_added_files(
    spark, take, create_table, tmp_path
):
    folder = tmp_path / "rates at 100%"
    folder.mkdir()
    location = f"table:{create_table(folder)}"
    assert take(location) == [""]
    write_rates(folder / "1.parquet", make_rate("a", "2022-01-01"))
    assert take(location) == ["a"]

    corrupt_file(folder / "1.parquet")
    before = source_state(spark, {"fx_rates": location}, "fx_rates")
    assert (
        take(location) == []
        and source_state(spark, {"fx_rates": location}, "fx_rates") == before
    )
    write_rates(folder / "2.parquet", make_rate("b", "2021-01-01"))
    assert (
        take(location) == ["b"]
        and source_state(spark, {"fx_rates": location}, "fx_rates") != before
    )


def test_only_registered_partitions_are_scanned_regardless_of_location(
    spark, take, create_table, tmp_path
):
    name = create_table(tmp_path / "rates", ", batch int", "PARTITIONED BY (batch)")
    for folder, currencies in {
        "rates/batch=1": "a",
        "rates/batch=2": "ac",
        "elsewhere [1]": "b",
    }.items():
        write_rates(
            tmp_path / folder / "part.parquet",
            *(make_rate(currency, "2022-01-01") for currency in currencies),
        )
    spark.sql(
        f"ALTER TABLE {name} ADD PARTITION (batch=1) PARTITION (batch=3) LOCATION '{tmp_path}/elsewhere [1]'"
    )
    assert take(f"table:{name}") == ["ab"]
    assert (
        open_feed(spark, {"fx_rates": f"table:{name}"}, "fx_rates").files.count() == 2
    )

    spark.sql(f"ALTER TABLE {name} DROP PARTITION (batch=1)")
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (batch=2)")
    assert take(f"table:{name}") == ["c"]
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (batch=1)")
    assert take(f"table:{name}") == ["a"]


def test_row_changes_are_detected_when_files_are_unchanged(
    spark, take, create_table, tmp_path
):
    name = create_table(
        tmp_path / "rates", partition_clause="PARTITIONED BY (from_cur)"
    )
    make_df(spark, "fx_rates", [make_rate("a", "2022-01-01")]).drop(
        "from_cur"
    ).write.parquet(f"{tmp_path}/part")
    for currency in "ab":
        spark.sql(
            f"ALTER TABLE {name} ADD PARTITION (from_cur='{currency}') LOCATION '{tmp_path}/part'"
        )
        assert take(f"table:{name}") == [currency]
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (from_cur='{currency}')")
    for currency in "cd":
        query = f"SELECT *, '{currency}' AS from_cur FROM parquet.`{tmp_path}/part`"
        spark.sql(f"CREATE OR REPLACE VIEW {name}_view AS {query}")
        assert take(f"table:{name}_view") == [currency]


def test_published_table_is_scanned_incrementally_by_version(spark, take, tmp_path):
    table = Table(spark, f"{tmp_path}/rates", compact_after=3)
    location = f"published:{tmp_path}/rates"
    for month, currency in enumerate("abc", 1):
        table.append(
            make_df(spark, "fx_rates", [make_rate(currency, f"2022-0{month}-01")])
        )
        assert take(location) == [currency]
    table.append(make_df(spark, "fx_rates", [make_rate("a", "2022-01-01")]))
    assert take(location) == ["a"]
    assert open_feed(spark, {"fx_rates": location}, "fx_rates").files.count() == len(
        table.read().inputFiles()
    )


def test_rows_superseded_by_upsert_are_not_ingested(spark, take, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/rates", ["loaded_at"])
    for currency in "ab":
        table.upsert(make_df(spark, "fx_rates", [make_rate(currency, "2022-01-01")]))
    assert take(f"published:{table.location}") == ["b"]


def test_file_arriving_at_refresh_start_is_not_skipped(
    spark, sources, tmp_path, monkeypatch
):
    def write_lines(filename, amount):
        lines = [make_invoice(name, amount) for name in "ABCD"]
        pq.write_table(
            arrow_table(SOURCE_SCHEMAS["spend_raw"], lines),
            tmp_path / "lines" / filename,
        )

    def add_file_then_get_state(session, inputs, name):
        if name == "spend_raw":
            write_lines("2.parquet", 2)
        return source_state(session, inputs, name)

    (tmp_path / "lines").mkdir()
    write_lines("1.parquet", 1)
    monkeypatch.setattr(refresh, "source_state", add_file_then_get_state)
    locations = get_source_locations(sources()) | {"spend_raw": f"{tmp_path}/lines"}
    staged = refresh.refresh_tables(spark, locations, f"{tmp_path}/marts")[
        "spend_facts"
    ].read()
    assert rows(staged, "spend") == [(1,)] * 3 + [(2,)] * 3


def test_compacted_or_rewritten_files_add_only_new_rows(take, tmp_path):
    initial_rates = [make_rate("a", "2022-01-01"), make_rate("b", "2022-01-01")]
    for index, row in enumerate(initial_rates):
        write_rates(tmp_path / "parts" / f"{index}.parquet", row)
    assert take(tmp_path / "parts") == ["ab"]
    write_rates(tmp_path / "merged.parquet", *initial_rates)
    assert take(tmp_path / "merged.parquet") == []
    write_rates(
        tmp_path / "merged.parquet", initial_rates[0], make_rate("c", "2022-01-01")
    )
    assert take(tmp_path / "merged.parquet") == ["c"]


def test_row_identity_is_stable_across_file_formats(spark, take, tmp_path):
    rates = []
    for fmt in ("csv", "json", "orc"):
        rates.append(
            make_rate(fmt, "2022-01-01")
            | {"rate_mult": "1.5", "effdt": "2022-03-13 02:30:00.000001"}
        )
        export(make_df(spark, "fx_rates", rates), f"{fmt}:{tmp_path}/{fmt}")
        assert take(f"{fmt}:{tmp_path}/{fmt}") == [fmt]


def test_archive_keeps_max_duplicate_count_across_snapshots(
    spark, tmp_path, as_if_large
):
    rng, max_counts = random.Random(0), Counter()
    keys = [
        (name, f"2022-0{month}-01 0{hour}:00:00")
        for name in "AB"
        for month in (1, 2)
        for hour in range(3)
    ]
    for size in (8, 20, 6, 30_000):
        snapshot = Counter(rng.choices(keys, [30, *[1] * 11], k=size))
        lines = make_df(
            spark,
            "spend_raw",
            [make_invoice(name, 1, loaded_at=ts) for name, ts in snapshot.elements()],
        )
        report = jobs.source_archive(spark, {"spend_raw": lines}, str(tmp_path))
        added = snapshot - max_counts
        max_counts = snapshot | max_counts
        assert rows(report.groupBy().sum()) == [
            (snapshot.total(), added.total(), max_counts.total())
        ]
    archived = rows(
        Table(spark, tmp_path).read(), "normalized_supplier_name", "loaded_at"
    )
    assert Counter((name, str(ts)) for name, ts in archived) == max_counts


@pytest.mark.parametrize(
    "table, label, written, kept",
    [
        ("/_loads/ledger", "000002", False, "AC"),
        ("/_loads/ledger", "000002", True, "ABC"),
        ("", "load-000002", True, "ABC"),
    ],
)
def test_interrupted_sync_resumes_after_source_rows_are_deleted(
    spark, sources, tmp_path, table, label, written, kept
):
    def sync(names):
        jobs.source_archive(
            spark,
            sources(spend_raw=[make_invoice(name, 1) for name in names]),
            str(tmp_path),
        )

    def read_archived_names():
        return "".join(
            name
            for (name,) in rows(
                Table(spark, tmp_path).read(), "normalized_supplier_name"
            )
        )

    sync("A")
    with stopped_at(f"{tmp_path}{table}", label, written=written):
        sync("ABC")
    assert read_archived_names() == ("A" if table else "ABC")
    sync("C")
    assert read_archived_names() == kept
    # Only the copy staged by the interrupted run remains.
    assert len(list(Path(tmp_path).glob("_loads/scans/*"))) == 1


def test_scan_is_not_committed_if_source_changes_mid_scan(spark, tmp_path, take):
    marker = str(tmp_path / "was read")
    is_first_read = F.udf(
        lambda _: not os.path.exists(marker) and not os.mkdir(marker), "boolean"
    ).asNondeterministic()
    unstable_df = make_df(spark, "fx_rates", [make_rate("a", "2022-01-01")]).filter(
        is_first_read("from_cur")
    )
    with pytest.raises(SourceChangedError):
        apply_new_loads(Feed(unstable_df), f"{tmp_path}/target", pytest.fail)
    assert take([make_rate("a", "2022-01-01")]) == ["a"]


def test_target_tracking_only_load_timestamps_is_rejected(take, tmp_path):
    (tmp_path / "target" / "_loads" / "planned").mkdir(parents=True)
    with pytest.raises(ValueError, match="new target"):
        take([])
