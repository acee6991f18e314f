"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.inputs import PASSING_FLAG_VALUES
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import Table
from spendloom.specifications import load_specification

# Disable automatic broadcast joins and partition coalescing so that small inputs use the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DEFAULTS = {"loaded_at": "2022-01-01 00:00", **PASSING_FLAG_VALUES}


def sample_data_dir() -> Path:
    """Return the directory containing the sample warehouses, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts with a subset of the columns. Dates and decimals may be strings."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE empty ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
        arrow_schema = connection.table("empty").to_arrow_table().schema
    records = [
        (
            DEFAULTS | row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row))
        )
        for row in rows
    ]
    columns = []
    for field in arrow_schema:
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            columns.append(
                pa.array(
                    [None if v is None else str(v) for v in values], pa.string()
                ).cast(field.type)
            )
        else:
            columns.append(pa.array(values, field.type))
    return pa.table(columns, schema=arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or the name of a source table."""
    schema = SOURCE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_sources(
    source_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_invoice(
    supplier_name: str | None, amount: object, **overrides: object
) -> dict:
    return {
        "normalized_supplier_name": supplier_name,
        "total_spend": None if amount is None else str(amount),
        **overrides,
    }


def alias(variation: str | None, name: str | None, **overrides: object) -> dict:
    return {"org_name_variation": variation, "org_name": name, **overrides}


def query_duckdb(source_dir: str, sql: str, **named_dfs: DataFrame) -> pa.Table:
    """Run DuckDB SQL over the source tables in ``source_dir`` and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        for name, df in named_dfs.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(tuples, key=sort_key)


def assert_matches_sql(
    result_df: DataFrame, source_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that columns, types and rows match the DuckDB query result, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = query_duckdb(source_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert expected.num_rows or may_be_empty, "the input gives the job nothing to do"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} is not {expected_row}"


def assert_matches_specification(
    result_df: DataFrame, source_dir: str, spec_name: str, may_be_empty: bool = False
) -> None:
    assert_matches_sql(
        result_df, source_dir, load_specification(spec_name), may_be_empty
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def count_shuffled_rows(df: DataFrame, partitioned_by: str) -> int:
    """Count rows written by shuffles whose partitioning contains ``partitioned_by``. Collect ``df`` before calling."""

    def count_in_subtree(node) -> int:
        plan_accessor = {"AdaptiveSparkPlan": "executedPlan"}.get(
            node.nodeName(), "plan"
        )
        if node.nodeName().endswith(("AdaptiveSparkPlan", "QueryStage")):
            return count_in_subtree(getattr(node, plan_accessor)())
        is_matching_exchange = (
            node.nodeName() == "Exchange"
            and partitioned_by in node.outputPartitioning().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Check the module's selected ``case`` parameters in a thread pool, since one small job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=7)
    yield {
        case: pool.submit(check, *case)
        for case in (test.callspec.params["case"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


_stops: dict[str, tuple[str, bool]] = {}
_write = Table._write


def stoppable_write(
    table: Table, new_rows: DataFrame, kind: str, label: str | None, *base: object
) -> None:
    """Replace ``Table._write`` during tests so that :func:`stopped_at` can inject a failure in any thread."""
    label_prefix, fail_after_write = _stops.get(table.location, ("", True))
    should_fail = label_prefix and (label or "").startswith(label_prefix)
    if fail_after_write or not should_fail:
        _write(table, new_rows, kind, label, *base)
    if should_fail:
        raise RuntimeError("stopped by the test")


@contextmanager
def stopped_at(location: str, label: str, *, written: bool) -> Iterator[None]:
    """Inject a write failure for the table at ``location`` and assert that the enclosed job raises it.

    A write whose label starts with ``label`` fails just after writing if ``written`` is true, otherwise just before.
    """
    _stops[location] = label, written
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _stops[location]
