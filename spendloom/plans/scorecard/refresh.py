"""End-to-end refresh pipeline: build the four staging tables, then the scorecard."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.amounts import sum_doubles
from spendloom.operators.unions import union_by_name
from spendloom.plans.scorecard.assembly import build_scorecard
from spendloom.plans.scorecard.release import UNLIMITED_DROP_PCT
from spendloom.plans.staging.facts import STAGED_TABLES, derive_facts
from spendloom.session import map_concurrently, in_progress
from spendloom.sources.catalog import ensure_name_available, save_table, register
from spendloom.sources.readers import Sources, read_sources, source_state
from spendloom.sources.tables import Table, state_label
from spendloom.sources.workspace import scratch_path

log = logging.getLogger(__name__)

# Maps each table to the supplier name column and amount expression used for its control totals.
CONTROL_TOTAL_COLUMNS = {
    "spend_facts": (NAME, "spend"),
    "po_facts": (NAME, "coalesce(value_po_converted, value_po)"),
    "pr_facts": (NAME, "value_pr_usd"),
    "s2c_facts": ("supplier_name", "total_spend_project_usd"),
    "supplier_scorecard": (NAME, "cumulative_spend"),
}


def refresh_tables(
    spark: SparkSession,
    sources: Sources,
    target: str,
    run_id: str = "",
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> dict[str, Table]:
    """Validate all sources, then refresh the five tables in the ``target`` directory.

    Each write is labelled with the state of its sources. A table whose latest version already has that label is
    skipped, so a restart resumes an interrupted run but always rebuilds tables whose sources have changed.
    ``run_id`` is part of the label: pass a new one to force a full rebuild. ``strict`` rejects a scorecard with
    infinite totals instead of publishing them as null. ``max_fall`` rejects one whose volume from any source drops
    by more than that percentage. The staging tables are still replaced, so they can be used to debug the rejection.
    """
    source_names = list(read_sources(spark, sources))
    states = dict(
        zip(
            source_names,
            map_concurrently(
                spark, lambda name: source_state(spark, sources, name), source_names
            ),
        )
    )
    # Read the sources after capturing their state, so a label never covers a file that arrived too late to be read.
    source_dfs = read_sources(spark, sources)
    tables = {name: Table(spark, f"{target}/{name}") for name in CONTROL_TOTAL_COLUMNS}

    def refresh_if_stale(
        name: str, inputs: Iterable[str], write: Callable[[Table, str], object]
    ) -> DataFrame:
        label = state_label(tables[name], "refresh", [run_id, *map(states.get, inputs)])
        if tables[name].has(label):
            log.info("%s is up to date", name)
        else:
            write(tables[name], label)
        return tables[name].read()

    def stage_table(name: str) -> DataFrame:
        inputs = STAGED_TABLES[name].sources
        return refresh_if_stale(
            name,
            inputs,
            lambda table, label: table.replace(
                derive_facts(spark, source_dfs, name), label
            ),
        )

    def write_scorecard(table: Table, label: str) -> None:
        supplier_dfs = source_dfs["supplier_aliases"], source_dfs["supplier_master"]
        build_scorecard(
            facts,
            *supplier_dfs,
            target=table,
            strict=strict,
            max_fall=max_fall,
            label=label,
        )

    # Start computing each table's measures as soon as it is staged, without waiting for the others.
    with in_progress(spark, stage_table, STAGED_TABLES) as facts:
        refresh_if_stale("supplier_scorecard", source_dfs, write_scorecard)
    return tables


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a table across runs."""
    supplier_col, amount_expr = CONTROL_TOTAL_COLUMNS[name]
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.columns)).alias("column_count"),
        F.countDistinct(supplier_col).alias("supplier_count"),
        sum_doubles(F.expr(amount_expr)).alias("amount_total"),
    )


def full_refresh(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    run_id: str = "",
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> DataFrame:
    """Run or resume the four staging jobs and the scorecard build, and return each table's control totals."""
    tables = refresh_tables(
        spark,
        sources,
        target or scratch_path(spark, "refresh"),
        run_id,
        strict,
        max_fall,
    )
    return union_by_name(
        control_totals(name, table.read()) for name, table in tables.items()
    )


def refresh_catalog(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    namespace: str = "procurement",
    run_id: str = "",
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> DataFrame:
    """Run the full refresh, register its five tables in a catalog namespace, and return their control totals.

    Catalog entries are updated only after all five tables are written, so the previous entries remain if the run
    fails or if ``strict`` or ``max_fall`` rejects the scorecard. Data files are written to ``target``, which defaults
    to a directory under the namespace location.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    target = (
        target
        or f"{spark.catalog.getDatabase(namespace).locationUri}/spendloom-versions"
    )
    for name, table in refresh_tables(
        spark, sources, target, run_id, strict, max_fall
    ).items():
        register(table, f"{namespace}.{name}")
    return union_by_name(
        control_totals(name, spark.table(f"{namespace}.{name}"))
        for name in CONTROL_TOTAL_COLUMNS
    )


def refresh_warehouse(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    namespace: str = "procurement",
    naming: str = "{table}",
    provider: str | None = None,
    replace: bool = False,
    strict: bool = False,
    max_fall: float = UNLIMITED_DROP_PCT,
) -> DataFrame:
    """Run the full refresh, load its five tables into a warehouse as managed tables, and compute control totals there.

    ``namespace`` can be in any catalog configured on the session; set the endpoint and credentials in that config too.
    ``naming`` is the table name template and ``provider`` is the table format. If a table already exists, the job
    fails before loading anything, unless ``replace`` is set. A failed load leaves its table unchanged.

    The tables are built in ``target`` first. The result has their control totals and pre-load counts (``rows_before``).
    Nothing is loaded if ``strict`` or ``max_fall`` rejects the scorecard. Volume drops are measured against the
    previous scorecard in ``target``.
    """
    qualified_names = {
        table: f"{namespace}.{naming.format(table=table)}"
        for table in CONTROL_TOTAL_COLUMNS
    }
    if len(set(qualified_names.values())) < len(qualified_names):
        raise ValueError(f"the naming {naming!r} doesn't tell the tables apart")
    if max_fall < UNLIMITED_DROP_PCT and not target:
        raise ValueError("max_fall needs a target that is kept from run to run")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name in qualified_names.values():
        ensure_name_available(spark, name, replace)
    tables = refresh_tables(
        spark,
        sources,
        target or scratch_path(spark, "refresh"),
        strict=strict,
        max_fall=max_fall,
    )

    def load_table(table: str) -> DataFrame:
        name = qualified_names[table]
        rows_before = (
            spark.table(name).count() if spark.catalog.tableExists(name) else None
        )
        save_table(tables[table].read(), name, replace, provider)
        totals = control_totals(table, spark.table(name))
        return totals.select(
            "table_name",
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            *totals.columns[1:],
        )

    return union_by_name(map_concurrently(spark, load_table, list(qualified_names)))
