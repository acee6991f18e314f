"""Tests that catalog tables are replaced by name and the previous table stays readable after any failure."""

import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import DataFrame

from spendloom import jobs
from spendloom.sources import catalog
from spendloom.sources.catalog import (
    DataMismatchError,
    TableExistsError,
    save_table,
    register,
    list_retired_tables,
    supports_atomic_replace,
    recover_table_swap,
)
from spendloom.sources.sinks import export
from spendloom.sources.tables import Table
from tests.support import assert_matches_specification, make_df, rows

FAILING_QUERY = (
    "SELECT if(id < 8, id, raise_error('broken row')) AS other FROM range(9)"
)
EDGE_CASE_SCHEMA = "text string, amount decimal(38,9), time timestamp_ntz"
EDGE_CASE_ROWS = [
    (None, None, None),
    ("", "12345678901234567890123456789.000000001", "2022-03-13 02:30:00.000001"),
    (" Zoë \U0001d419 ", "-0.5", "1999-12-31"),
    ("long\n" * 20_000, "0", None),
]


@pytest.fixture
def name(spark, request):
    """Create a one-row table in its own namespace, as an external writer would, and return its name."""
    namespace = f"case_{abs(hash(request.node.name))}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    spark.range(1).write.saveAsTable(f"{namespace}.facts")
    return f"{namespace}.facts"


@pytest.fixture(scope="module")
def staging_session(spark, tmp_path_factory):
    """Return a session with a ``lake`` catalog that supports atomic table replacement."""
    if not shutil.which("javac"):
        pytest.skip("the catalog for this test needs a Java compiler")
    classes_dir = tmp_path_factory.mktemp("classes")
    source = Path(__file__).with_name("StagingCatalog.java")
    classpath = Path(pyspark.__file__).parent / "jars" / "*"
    subprocess.run(
        ["javac", "-proc:none", "-cp", classpath, "-d", classes_dir, source], check=True
    )
    jar = Path(shutil.make_archive(classes_dir, "zip", classes_dir)).rename(
        f"{classes_dir}.jar"
    )
    session = spark.newSession()
    session.sql(f"ADD JAR {jar}")
    session.conf.set("spark.sql.catalog.lake", "StagingCatalog")
    return session


def list_tables_in_same_database(spark, name):
    return {
        table.name
        for table in spark.catalog.listTables(name.partition(".")[0])
        if not table.isTemporary
    }


def test_overwrite_requires_replace_flag_and_preserves_values(spark, name):
    source_df = make_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS * 2)
    with pytest.raises(TableExistsError):
        export(source_df, f"table:{name}")
    export(source_df, f"table:{name}", replace=True)
    assert (spark.table(name).dtypes, rows(spark.table(name))) == (
        source_df.dtypes,
        rows(source_df),
    )
    (retired_table,) = list_retired_tables(spark, name.partition(".")[0])
    assert rows(spark.table(retired_table)) == [(0,)]


def test_failed_load_keeps_existing_table_and_cleans_up(spark, name):
    with pytest.raises(Exception, match="broken row"):
        save_table(spark.sql(FAILING_QUERY), name, replace=True)
    assert (rows(spark.table(name)), list_tables_in_same_database(spark, name)) == (
        [(0,)],
        {"facts"},
    )


def test_replace_is_aborted_when_warehouse_trims_strings(spark, name, monkeypatch):
    padded_df = spark.sql("SELECT ' a ' AS text")
    monkeypatch.setattr(
        padded_df, "writeTo", padded_df.selectExpr("trim(text) AS text").writeTo
    )
    with pytest.raises(DataMismatchError):
        save_table(padded_df, name, replace=True)
    assert rows(spark.table(name)) == [(0,)]


@pytest.mark.parametrize("killed", [False, True])
def test_interrupted_schema_change_keeps_previous_table(spark, name, tmp_path, killed):
    def publish(df: DataFrame):
        table.replace(df)
        register(table, name)

    def rename_with_interrupt(session, old_name, new_name):
        if "incoming" in old_name or killed and new_name == name:
            raise KeyboardInterrupt
        original_rename(session, old_name, new_name)

    table = Table(spark, tmp_path)
    original_rename = catalog._rename
    publish(spark.sql("SELECT 'first' AS text"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(catalog, "_rename", rename_with_interrupt)
        publish(spark.sql("SELECT 2 AS number"))
    assert (
        recover_table_swap(spark, name) if killed else spark.catalog.tableExists(name)
    )
    assert rows(spark.table(name)) == [("first",)]
    register(table, name)
    assert rows(spark.table(name)) == [(2,)]


def test_staging_catalog_replaces_tables_atomically(staging_session):
    spark, name = staging_session, "lake.marts.facts"
    assert supports_atomic_replace(spark, name) and not supports_atomic_replace(
        spark, "default.facts"
    )
    save_table(spark.range(1), name)
    with pytest.raises(Exception, match="broken row"):
        save_table(spark.sql(FAILING_QUERY), name, replace=True)
    assert rows(spark.table(name)) == [(0,)]
    save_table(spark.sql("SELECT 'new' AS text"), name, replace=True)
    assert rows(spark.table(name)) == [("new",)]


def test_refresh_warehouse_loads_all_five_tables_using_name_template(
    spark, awkward, tmp_path
):
    def load(**options):
        return jobs.refresh_warehouse(
            spark, awkward, str(tmp_path), "outside", "mart_{table}", **options
        )

    spark.sql("CREATE NAMESPACE outside")
    for table in ("mart_s2c_facts", "bystander"):
        spark.range(3).write.saveAsTable(f"outside.{table}")
    with pytest.raises(TableExistsError):
        load()
    assert not list(tmp_path.iterdir())

    first_report = load(replace=True, provider="orc").toArrow()
    assert [
        row for row in rows(first_report, "table_name", "rows_before") if row[1]
    ] == [("s2c_facts", 3)]
    assert_matches_specification(
        spark.table("outside.mart_s2c_facts"), awkward, "s2c_facts"
    )
    second_report = load(replace=True)
    assert rows(second_report, "table_name", "rows_before") == rows(
        first_report, "table_name", "row_count"
    )
    assert_matches_specification(
        second_report.drop("rows_before"), awkward, "full_refresh"
    )
    assert spark.table("outside.bystander").count() == 3
