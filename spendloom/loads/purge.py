"""Purge removed clients from stored copies of the sources. The removal flag by itself only filters invoices.

The ids to purge are derived from rows that the purge itself deletes. They are therefore logged before any copy is
modified, and every later purge reads the log in addition to its sources::

    log/clients     removed clients, each with the timestamp of the load that removed it
    log/projects    projects owned only by removed clients, with those clients
    log/planned     row and id counts to erase, per purge and table
    log/finished    erased and retained counts, written once no version of any copy contains an erased row
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.session import map_concurrently
from spendloom.sources.files import Folder
from spendloom.sources.readers import Sources, read_sources, source_state
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import Table, state_label
from spendloom.sources.workspace import scratch_path


class OwnerKey(NamedTuple):
    """The ``column`` that identifies a row's owner, and the ``kind`` of id it holds (client or project)."""

    column: str
    kind: str


OWNER_KEYS = {
    "spend_raw": OwnerKey("customer_party_id", "client"),
    "po_lines": OwnerKey("clientid", "client"),
    "pr_header": OwnerKey("clientid", "client"),
    "pr_detail": OwnerKey("clientid", "client"),
    "s2c_summary": OwnerKey("clientid", "client"),
    "s2c_detail": OwnerKey("projectid", "project"),
    "s2c_contact": OwnerKey("projectid", "project"),
}


class ErasedRowsRemainError(RuntimeError):
    """The current copies are purged, but superseded versions still contain erased rows. ``folders`` can be deleted."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"delete these earlier versions, then run the purge again: {', '.join(folders)}"
        )
        self.folders = folders


def find_removed_clients(
    invoices: DataFrame, logged_clients: DataFrame | None = None
) -> DataFrame:
    """Return ``client, removed_at`` for clients whose latest removal flags are all ``Removed``.

    A client in ``logged_clients`` stays removed until a load with the same or a later timestamp flags it ``Retained``.
    """
    flagged = invoices.filter(
        "customer_party_id IS NOT NULL AND flag_removed_clients IN ('Removed', 'Retained')"
    )
    is_retained = F.col("flag_removed_clients") == "Retained"
    statuses = flagged.select(
        F.col("customer_party_id").alias("client"),
        "loaded_at",
        is_retained.alias("stays"),
    )
    if logged_clients is not None:
        statuses = statuses.union(
            logged_clients.select("client", "removed_at", F.lit(False))
        )
    latest = statuses.groupBy("client").agg(
        F.max(F.struct("loaded_at", "stays")).alias("verdict")
    )
    return latest.filter("NOT verdict.stays").selectExpr(
        "client", "verdict.loaded_at AS removed_at"
    )


def find_orphaned_projects(
    summaries: DataFrame,
    removed_clients: DataFrame,
    logged_projects: DataFrame | None = None,
) -> DataFrame:
    """Return ``project, client`` for projects whose owners, current or logged, are all in ``removed_clients``."""
    owners = summaries.filter("projectid IS NOT NULL").selectExpr(
        "projectid AS project", "clientid AS client"
    )
    owners = (
        owners if logged_projects is None else owners.unionByName(logged_projects)
    ).distinct()
    retained_projects = (
        lookup(owners, removed_clients, ["client"], "left_anti")
        .select("project")
        .distinct()
    )
    return lookup(owners, retained_projects, ["project"], "left_anti")


class Purge:
    """Manages the purged source ``copies`` in a target folder, and their audit log."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self.copies = {name: Table(spark, f"{target}/{name}") for name in OWNER_KEYS}
        self.clients, self.projects, self.planned, self.finished = (
            Table(spark, f"{target}/log/{name}")
            for name in ("clients", "projects", "planned", "finished")
        )

    def run(self, sources: Sources) -> DataFrame:
        """Overwrite each copy with its source minus the erased rows, skipping steps already done for these sources."""
        spark, names = self._spark, list(OWNER_KEYS)
        states = map_concurrently(
            spark, lambda name: source_state(spark, sources, name), names
        )
        label = state_label(self.clients, "purge", states)
        source_dfs = read_sources(spark, sources, names)

        self.clients.replace(
            find_removed_clients(
                source_dfs["spend_raw"], _read_if_exists(self.clients)
            ),
            label,
        )
        orphaned = find_orphaned_projects(
            source_dfs["s2c_summary"],
            self.clients.read(),
            _read_if_exists(self.projects),
        )
        self.projects.replace(orphaned, label)
        erased_counts = (
            _summarize_row_counts(
                name,
                self._erased(name, _count_rows_per_id(name, source_dfs[name])),
                "erased",
            )
            for name in names
        )
        self.planned.append(
            union_by_name(erased_counts).withColumn("purge", F.lit(label)), label
        )

        map_concurrently(
            spark,
            lambda name: self.copies[name].replace(
                self._kept(name, source_dfs[name]), label
            ),
            names,
        )
        if not self.finished.has(label):
            self._finish(label)
        return self.finished.read().filter(F.col("purge") == label).drop("purge")

    def _finish(self, label: str) -> None:
        folders_per_copy = map_concurrently(
            self._spark, self._remains, list(OWNER_KEYS)
        )
        if remaining := [folder for folders in folders_per_copy for folder in folders]:
            raise ErasedRowsRemainError(remaining)
        kept_counts = union_by_name(
            _summarize_row_counts(name, _count_rows_per_id(name, table.read()), "kept")
            for name, table in self.copies.items()
        )
        counts = (
            self.planned.read()
            .filter(F.col("purge") == label)
            .join(kept_counts, "table_name")
        )
        columns = [
            "table_name",
            "rows_erased",
            "rows_kept",
            "ids_erased",
            "ids_kept",
            "purge",
        ]
        self.finished.append(counts.select(*columns), label)

    def _remains(self, table_name: str) -> list[str]:
        """Return paths of superseded versions containing erased rows, or unreadable files from an interrupted write."""

        def may_contain_erased_rows(path: str) -> bool:
            df = self._spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(path)
            is_partial_write = Folder(self._spark, path).has("_temporary")
            return (
                is_partial_write
                or not self._erased(
                    table_name, _count_rows_per_id(table_name, df)
                ).isEmpty()
            )

        # Skip earlier attempts with the current label, which were already written without the erased rows.
        table = self.copies[table_name]
        superseded_paths = (
            path
            for path in table.superseded()
            if not path.endswith(table.latest().label)
        )
        return list(filter(may_contain_erased_rows, superseded_paths))

    def _kept(self, table_name: str, df: DataFrame) -> DataFrame:
        return lookup(
            _with_owner_id(table_name, df), self._ids(table_name), ["_id"], "left_anti"
        ).drop("_id")

    def _erased(self, table_name: str, rows_per_id: DataFrame) -> DataFrame:
        return lookup(rows_per_id, self._ids(table_name), ["_id"], "left_semi")

    def _ids(self, table_name: str) -> DataFrame:
        if OWNER_KEYS[table_name].kind == "client":
            return self.clients.read().selectExpr("client AS _id")
        return self.projects.read().selectExpr("project AS _id").distinct()


def removed_client_purge(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Purge removed clients from stored copies of the sources, cascading to their projects' suppliers and contacts.

    Returns one row per table, with the row and id counts erased and those read back after the purge. Rows without a
    client are retained, as are a project's suppliers and contacts while it still has a summary. The sources are never
    modified, unless they are the ``published:`` copies in ``target``.

    No files are deleted. If versions written by earlier runs contain erased rows, the job replaces all copies and then
    fails with the list of those folders. Delete them and rerun the job to complete the purge.
    """
    return Purge(spark, target or scratch_path(spark, "purge")).run(sources)


def _with_owner_id(table_name: str, df: DataFrame) -> DataFrame:
    return df.withColumn("_id", F.col(OWNER_KEYS[table_name].column).cast("string"))


def _count_rows_per_id(table_name: str, df: DataFrame) -> DataFrame:
    return _with_owner_id(table_name, df).groupBy("_id").count()


def _summarize_row_counts(
    table_name: str, rows_per_id: DataFrame, suffix: str
) -> DataFrame:
    counts = total("count").alias(f"rows_{suffix}"), F.count("_id").alias(
        f"ids_{suffix}"
    )
    return rows_per_id.agg(F.lit(table_name).alias("table_name"), *counts)


def _read_if_exists(table: Table) -> DataFrame | None:
    return table.read() if table.exists() else None
