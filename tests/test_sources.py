from pathlib import Path
from types import SimpleNamespace

import pytest

from spendloom.sources.readers import MissingColumnsError, read_location, read_source
from spendloom.sources.sinks import export
from spendloom.sources.tables import KeyedTable, Table, publish
from spendloom.sources.workspace import is_small, materialize, shared_folder
from tests.support import make_df, rows, settings

RATES = [
    ("EUR", "2022-03-13 02:30:00.000001", "1.12345678", "2022-01-01"),
    ("", None, None, "2022-01-02"),
]


@pytest.mark.parametrize("prefix", ["", "csv:", "orc:", "json:"])
def test_exported_files_can_be_read_as_source(spark, tmp_path, prefix):
    rates_df = make_df(spark, "fx_rates", RATES)
    location = f"{prefix}{tmp_path}/rates"
    export(rates_df, location)
    assert rows(read_source(spark, {"fx_rates": location}, "fx_rates")) == rows(
        rates_df
    )


def test_read_source_supports_catalog_tables_queries_and_published_tables(
    spark, tmp_path
):
    rates_df = make_df(spark, "fx_rates", RATES)
    export(rates_df, "table:rates")
    publish(rates_df, str(tmp_path), "rates")
    sql_source = "sql:SELECT 1 AS extra, loaded_at, string(effdt) AS EFFDT, from_cur AS FROM_CUR, rate_mult FROM rates"
    for location in ("table:rates", sql_source, f"published:{tmp_path}"):
        actual_df = read_source(spark, {"fx_rates": location}, "fx_rates")
        assert (actual_df.dtypes, rows(actual_df)) == (rates_df.dtypes, rows(rates_df))


def test_errors_identify_missing_columns_and_sources(spark):
    with pytest.raises(
        MissingColumnsError, match="fx_rates lacks the columns effdt, rate_mult"
    ):
        read_source(
            spark,
            {"fx_rates": make_df(spark, "fx_rates", RATES).drop("effdt", "rate_mult")},
            "fx_rates",
        )
    with pytest.raises(ValueError, match="no source was given for po_lines"):
        read_source(spark, {}, "po_lines")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken row')) AS id")
        )
    assert rows(Table(spark, tmp_path).read()) == [(0,), (1,)]

    previous_df = table.read()
    table.replace(spark.range(5, 6))
    assert (rows(table.read()), rows(previous_df)) == ([(5,)], [(0,), (1,)])
    assert Path(table.superseded()[-1]).name == "00000001-snapshot"


def test_view_shows_new_rows_only_after_reregistration(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    table.expose("numbers")
    table.append(spark.range(7, 8))
    assert rows(spark.table("numbers")) == [(0,)]
    table.expose("numbers")
    assert rows(spark.table("numbers")) == [(0,), (7,)]


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    writer_without_marker = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/00000001-append-first")
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    for _ in range(2):
        table.append(spark.range(1), "first")
    assert rows(table.read()) == [(0,)]


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, tmp_path, ["name"], compact_after=3)
    expected = {}
    for step, changed_keys in enumerate(
        [["a", None], ["b", "a"], ["a"], [None, "c"], [], ["b"]]
    ):
        expected |= dict.fromkeys(changed_keys, step)
        table.upsert(
            make_df(
                spark, "name string, step int", [(name, step) for name in changed_keys]
            )
        )
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert len(table.superseded()) == 3
    Table(spark, tmp_path).expose("steps")
    assert (
        rows(spark.table("steps"))
        == rows(read_location(spark, f"published:{tmp_path}"))
        == rows(table.read())
    )


def test_upsert_writes_only_changes_even_for_small_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(5))
    table.upsert(spark.range(4, 6))
    assert rows(spark.read.parquet(f"{tmp_path}/{table.latest().name}")) == [(4,), (5,)]


def test_tiered_compaction_merges_appends_and_preserves_labels(spark, tmp_path):
    table = Table(spark, tmp_path, compact_after=3)
    dir_counts = []
    for batch_id in [*range(10), 0]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2]
    assert rows(Table(spark, tmp_path).read()) == [
        (batch_id,) for batch_id in range(10)
    ]
    assert len(table.superseded()) == 8


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_is_small_uses_broadcast_join_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert is_small(spark.range(10)) and not is_small(spark.range(1000))
