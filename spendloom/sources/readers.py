"""Read sources and enforce their declared schemas.

Jobs accept ``sources`` in one of two forms: a folder containing ``<name>.parquet`` for each table, or a mapping from
table name to a DataFrame or to one of these locations:

=======================  ==============================================================
``table:DB.NAME``        a table or view in the session catalog
``sql:SELECT ...``       the result of a query, for example over a warehouse connector
``published:LOCATION``   a table written by another job in this library
``csv:PATH``             CSV extracts with a header
``orc:PATH``             ORC files
``json:PATH``            JSON lines
``PATH``                 Parquet files
=======================  ==============================================================
"""

import re
from collections.abc import Iterable, Mapping
from os import PathLike
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.functions.digests import checksum, row_digest
from spendloom.session import map_concurrently
from spendloom.sources.extracts import read_extract
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import UPSERT, Table

Sources = str | PathLike | Mapping[str, DataFrame | str]

_FILE_KINDS = ("csv", "orc", "json")
_OTHER_KINDS = ("table", "sql", "published")


class Feed(NamedTuple):
    """A source that is read on every run. ``files`` lists its input files if they fully determine ``rows``."""

    rows: DataFrame
    files: DataFrame | None = None


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def conform_to_schema(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types. Input names are case-insensitive."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    source_columns = {column.lower(): column for column in df.columns}
    missing = [column for column, _ in expected_dtypes if column not in source_columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(
            f"CAST(`{source_columns[column]}` AS {dtype}) AS `{column}`"
            for column, dtype in expected_dtypes
        )
    )


def read_location(spark: SparkSession, location: DataFrame | str) -> DataFrame:
    """Read a location without enforcing a schema."""
    if isinstance(location, DataFrame):
        return location
    scheme, _, target = location.partition(":")
    match scheme:
        case "table":
            # The session caches a table's file listing and would miss files added since by other writers.
            if not spark.catalog.isCached(target):
                spark.catalog.refreshTable(target)
            return spark.table(target)
        case "sql":
            return spark.sql(target)
        case "published":
            return Table(spark, target).read()
        case "csv":
            return read_extract(spark, target)
        case "orc":
            return spark.read.orc(target)
        case "json":
            return spark.read.json(target, primitivesAsString=True, mode="FAILFAST")
        case _:
            return spark.read.parquet(location)


def get_source_locations(folder: str | PathLike) -> dict[str, str]:
    """Map each source name to its Parquet path under ``folder``."""
    return {
        name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS
    }


def read_source(
    spark: SparkSession, sources: Sources, name: str, schema: str | None = None
) -> DataFrame:
    """Read a source with its declared schema, failing fast if a column is missing."""
    return conform_to_schema(
        read_location(spark, _resolve_location(sources, name)),
        schema or SOURCE_SCHEMAS[name],
        name,
    )


def open_feed(spark: SparkSession, sources: Sources, name: str) -> Feed:
    """Read a source, including its file listing if the files fully determine its rows.

    A listing is available for paths, Parquet and ORC catalog tables, and published tables without uncompacted upserts.
    Views, queries, DataFrames and tables in other formats have none.
    """
    location = _resolve_location(sources, name)
    df = read_source(spark, sources, name)
    return Feed(
        df,
        (
            _list_table_files(df)
            if _is_file_backed_table(location, df)
            else _list_files(spark, location)
        ),
    )


def source_state(spark: SparkSession, sources: Sources, name: str) -> str:
    """Fingerprint a source to detect changes. Scans rows only if there is no file listing; see :func:`open_feed`."""
    files_df = _list_files(spark, _resolve_location(sources, name))
    if files_df is None:
        source_df, files_df = open_feed(spark, sources, name)
    state_df = (
        source_df
        if files_df is None
        else files_df.select("path", "length", "modificationTime")
    )
    return str(
        tuple(
            state_df.agg(F.count("*"), checksum(row_digest(state_df.columns))).first()
        )
    )


def read_sources(
    spark: SparkSession, sources: Sources, names: Iterable[str] = SOURCE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read several sources concurrently and check their schemas. The result can be passed on as ``sources``."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_source(spark, sources, name), names
            ),
        )
    )


def _list_files(spark: SparkSession, location: DataFrame | str) -> DataFrame | None:
    if isinstance(location, DataFrame):
        return None
    scheme, _, path = location.partition(":")
    return (
        None
        if scheme in _OTHER_KINDS
        else spark.read.load(path if scheme in _FILE_KINDS else location, "binaryFile")
    )


def _is_file_backed_table(location: DataFrame | str, df: DataFrame) -> bool:
    """Return whether ``location`` is a table whose files fully determine the contents of ``df``."""
    if (
        isinstance(location, DataFrame)
        or not location.startswith(("table:", "published:"))
        or not _has_file_index(df)
    ):
        return False
    spark, (scheme, _, name) = df.sparkSession, location.partition(":")
    if scheme == "published":
        return Table(spark, name).latest().kind != UPSERT
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    # Partition values are stored in the catalog and can change without any file being modified.
    partition_columns = {
        column.name.lower()
        for column in spark.catalog.listColumns(name)
        if column.isPartition
    }
    return details.get("Provider", "").lower() in (
        "parquet",
        "orc",
    ) and partition_columns.isdisjoint(df.columns)


def _has_file_index(df: DataFrame) -> bool:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def _list_table_files(df: DataFrame) -> DataFrame | None:
    """List a table's files, if any. Partitions can have custom locations, so each partition folder is listed."""
    folders = sorted({unquote(file.rpartition("/")[0]) for file in df.inputFiles()})
    patterns = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", folder) for folder in folders]
    return df.sparkSession.read.load(patterns, "binaryFile") if patterns else None


def _resolve_location(sources: Sources, name: str) -> DataFrame | str:
    locations = (
        sources if isinstance(sources, Mapping) else get_source_locations(sources)
    )
    if name not in locations:
        raise ValueError(f"no source was given for {name}")
    return locations[name]
