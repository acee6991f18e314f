"""Named tables in the session catalog or an external warehouse catalog.

Tables are never truncated and reloaded. An atomic replace is used where the catalog supports it. Otherwise the data is
written to a staging table, which is swapped in with two renames. If the run fails between the renames, the original
table is restored: immediately, or by :func:`recover_table_swap` if the process was killed.

This module never deletes existing data. A managed table that is swapped out is kept under a timestamped name, and
:func:`list_retired_tables` lists these tables for a retention policy.
"""

import logging
import re
from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.digests import checksum, row_digest
from spendloom.operators.unions import union_by_name
from spendloom.sources.tables import SNAPSHOT, Table

log = logging.getLogger(__name__)

_DESCRIPTION = "Published by spendloom"
_OUTGOING = "_spendloom_outgoing"
_REPLACED = "_replaced_"


class TableExistsError(ValueError):
    """Raised when the table already exists and ``replace`` is not set."""


class DataMismatchError(RuntimeError):
    """Raised when rows read back differ from those written, e.g. because the warehouse rounds or trims values."""


def register(table: Table, name: str) -> None:
    """Register ``name`` as an external Parquet table over the latest snapshot of ``table``.

    A routine refresh only updates the location, atomically. If the schema has changed, or the existing entry was not
    registered by spendloom, a new catalog entry is swapped in.
    """
    spark = table.spark
    latest = table.latest()
    df = table.read()
    if latest.kind != SNAPSHOT:
        raise ValueError(
            f"{table.location} has changed since its last snapshot; expose it as a view instead"
        )
    location = f"{table.location}/{latest.name}"
    is_registered = (
        recover_table_swap(spark, name)
        and spark.catalog.getTable(name).description == _DESCRIPTION
    )
    if is_registered and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {{location}}", location=location)
        spark.catalog.refreshTable(name)
    else:
        _swap_table(
            spark,
            name,
            lambda staging_name: spark.catalog.createTable(
                staging_name, location, "parquet", df.schema, _DESCRIPTION
            ),
        )


def save_table(
    rows: DataFrame, name: str, replace: bool = False, provider: str | None = None
) -> None:
    """Save ``rows`` as the catalog table ``name``, replacing any existing table or view if ``replace`` is set.

    ``provider`` is the table format and defaults to the catalog's. Without atomic replace support, the staging table
    is verified against ``rows`` before the swap. This evaluates ``rows`` again, so materialize it first.
    """
    spark = rows.sparkSession

    def create_writer(table: str) -> DataFrameWriterV2:
        return rows.writeTo(table).using(provider) if provider else rows.writeTo(table)

    def write_and_verify(table: str) -> None:
        create_writer(table).create()
        if not _checksums_match(rows, spark.table(table)):
            raise DataMismatchError(
                f"the rows for {name} did not come back as they were written"
            )

    ensure_name_available(spark, name, replace)
    if not supports_atomic_replace(spark, name, provider):
        _swap_table(spark, name, write_and_verify)
    elif replace:
        create_writer(name).createOrReplace()
    else:
        create_writer(name).create()


def ensure_name_available(spark: SparkSession, name: str, replace: bool) -> None:
    if recover_table_swap(spark, name) and not replace:
        raise TableExistsError(f"{name} exists already; ask for it to be replaced")


def supports_atomic_replace(
    spark: SparkSession, name: str, provider: str | None = None
) -> bool:
    """Return whether the catalog supports staged tables. If not, ``createOrReplace`` drops the old table first."""
    statement = f"CREATE OR REPLACE TABLE {name} {f'USING {provider}' if provider else ''} AS SELECT 1 AS probe"
    try:
        return (
            "AtomicReplaceTableAsSelect"
            in spark.sql(f"EXPLAIN {statement}").first().plan
        )
    except AnalysisException:
        return False


def recover_table_swap(spark: SparkSession, name: str) -> bool:
    """Roll back an incomplete swap if ``name`` is missing, or else complete it. Return whether the table exists."""
    outgoing = _add_suffix(name, _OUTGOING)
    if spark.catalog.tableExists(outgoing):
        if spark.catalog.tableExists(name):
            _retire_table(spark, outgoing, name)
        else:
            _rename(spark, outgoing, name)
            log.warning(
                "%s is the previous table again, after a switch that didn't finish",
                name,
            )
    return spark.catalog.tableExists(name)


def list_retired_tables(spark: SparkSession, namespace: str) -> list[str]:
    """List a namespace's retired tables, oldest first for each original name. They are no longer read."""
    names = (
        table.tableName for table in spark.sql(f"SHOW TABLES IN {namespace}").collect()
    )
    return sorted(
        f"{namespace}.{name}"
        for name in names
        if re.search(rf"{_REPLACED}\d{{20}}$", name)
    )


def _swap_table(
    spark: SparkSession, name: str, prepare: Callable[[str], object]
) -> None:
    staging_name = _add_suffix(name, f"_incoming_{uuid4().hex[:12]}")
    try:
        prepare(staging_name)
        if spark.catalog.tableExists(name):
            _rename(spark, name, _add_suffix(name, _OUTGOING))
        _rename(spark, staging_name, name)
    finally:
        recover_table_swap(spark, name)
        spark.sql(f"DROP TABLE IF EXISTS {staging_name}")


def _retire_table(spark: SparkSession, outgoing: str, name: str) -> None:
    """Drop an external table or view, or rename a managed table to preserve its data."""
    table_type = spark.catalog.getTable(outgoing).tableType
    if table_type in ("EXTERNAL", "VIEW"):
        spark.sql(f"DROP {'TABLE' if table_type == 'EXTERNAL' else 'VIEW'} {outgoing}")
    else:
        retired_name = _add_suffix(
            name, f"{_REPLACED}{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
        )
        _rename(spark, outgoing, retired_name)
        log.info("the previous %s is now called %s", name, retired_name)


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table or view. The namespace is stripped because catalogs expect an unqualified new name."""
    object_type = (
        "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    )
    spark.sql(
        f"ALTER {object_type} {name} RENAME TO {re.search('(`[^`]+`|[^.`]+)$', new_name)[0]}"
    )


def _add_suffix(name: str, suffix: str) -> str:
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def _checksums_match(written: DataFrame, stored: DataFrame) -> bool:
    """Compare row counts and checksums. The warehouse may widen types, as long as the values cast back unchanged."""
    cast_df = stored.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in written.dtypes)
    )
    checksum_col = checksum(row_digest(written.columns))
    expected, actual = union_by_name(
        df.agg(F.count("*"), checksum_col.alias("sum")) for df in (written, cast_df)
    ).collect()
    return expected == actual
