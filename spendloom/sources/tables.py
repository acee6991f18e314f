"""Versioned output tables with atomic commits.

A table is a folder of numbered Parquet folders, one per write::

    supplier_totals/00000001-snapshot-load-2021/
    supplier_totals/00000002-upsert@1-load-2022/    (based on version 1)

A write is committed once its ``_SUCCESS`` marker exists, so readers never see failed or in-progress writes. Commits
need no rename, which makes them as safe on an object store as on HDFS. Nothing is ever overwritten or deleted.
Writes can carry a label, and each label is applied only once, so replayed loads and micro-batches are idempotent.

A table supports one writer at a time and any number of readers.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.operators.joins import lookup
from spendloom.sources.files import Folder
from spendloom.sources.workspace import materialize, scratch_path

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"

PreCommitHook = Callable[[Folder], None]

_LABEL_PATTERN = r"[\w.-]+"
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)-({SNAPSHOT}|{APPEND}|{UPSERT})(?:@(\d+))?(?:-({_LABEL_PATTERN}))?"
)


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    base: int
    label: str | None
    name: str


class Table:
    """A table that supports full replacement and appends. It can read any table, including a :class:`KeyedTable`.

    Compaction is tiered: every ``compact_after`` appends in a tier are merged into one in the next. Read and write
    amplification therefore grow only logarithmically with the number of appends.
    """

    def __init__(self, spark: SparkSession, location: str, compact_after: int = 8):
        self.spark = spark
        self.compact_after = compact_after
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._written: dict[str, StructType] = {}

    def exists(self) -> bool:
        return self.latest() is not None

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(self._is_finished, self._attempts()), None)

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        attempts = self._attempts(f"*-{label}") if label else []
        return any(
            attempt.label == label and self._is_finished(attempt)
            for attempt in attempts
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        live_versions = self._live_versions()
        if live_versions[-1].kind != UPSERT:
            return self._scan(*live_versions)
        snapshot_df, *upsert_dfs = map(self._scan, live_versions)
        changes_df = _union_with_layer_index(upsert_dfs)
        return lookup(
            snapshot_df, changes_df, self.keys, "left_anti", null_safe=True
        ).unionByName(self._newest(changes_df))

    def expose(self, view: str) -> None:
        """Create or replace a catalog view over the current version, so SQL users switch to it atomically."""
        live_versions = self._live_versions()
        scans = (
            f"SELECT *, {v.number} AS _layer FROM parquet.`{self.location}/{v.name}`"
            for v in live_versions
        )
        rank_expr = self._age() if live_versions[-1].kind == UPSERT else "1"
        ranked_sql = f"SELECT *, {rank_expr} AS _age FROM ({' UNION ALL '.join(scans)})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * EXCEPT (_layer, _age) FROM ({ranked_sql}) WHERE _age = 1"
        )

    @cached_property
    def keys(self) -> list[str]:
        """The upsert key columns stored in the table's metadata."""
        return [
            key for marker in self._folder.names("_keys/*") for key in marker.split(",")
        ]

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        pre_commit: PreCommitHook | None = None,
    ) -> None:
        """Write a new snapshot. ``pre_commit`` receives the uncommitted version's folder and may raise to reject it."""
        if not self.has(label):
            self._write(df, SNAPSHOT, label, None, pre_commit)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if self.has(label):
            return
        if self.keys:
            raise ValueError(f"{self.location} is keyed, and takes upserts only")
        retained = live_versions = self._live_versions() if self.exists() else []
        tier_span = self.compact_after
        while tier_versions := list(
            takewhile(
                lambda v: v.kind == APPEND and v.number - v.base < tier_span,
                reversed(retained),
            )
        ):
            if len(tier_versions) + 1 < self.compact_after:
                break
            retained, tier_span = (
                retained[: -len(tier_versions)],
                tier_span * self.compact_after,
            )
        if retained != live_versions:
            df = self._scan(*live_versions[len(retained) :]).unionByName(df)
        self._write(df, APPEND, label, retained[-1] if retained else None)

    def superseded(self) -> list[str]:
        """List folders whose Parquet files a retention policy may delete. Keep their markers, which record labels."""
        live_versions = self._live_versions()
        older_versions = (
            version
            for version in self._attempts()
            if version.number < live_versions[-1].number
        )
        return [
            f"{self.location}/{version.name}"
            for version in older_versions
            if version not in live_versions
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        base: Version | None,
        pre_commit: PreCommitHook | None = None,
    ) -> None:
        if label is not None and not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        number = next((version.number for version in self._attempts()), 0) + 1
        name = "-".join(
            filter(
                None,
                [f"{number:08d}", f"{kind}@{base.number}" if base else kind, label],
            )
        )
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", pre_commit is None
        )
        writer.parquet(f"{self.location}/{name}")
        if pre_commit:
            pre_commit(Folder(self.spark, f"{self.location}/{name}"))
            self._folder.touch(f"{name}/_SUCCESS")
        self._written = {name: df.schema}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _scan(self, *versions: Version) -> DataFrame:
        """Read versions that share a schema. Reusing the schema cached on write avoids a schema inference job."""
        schema = self._written.get(versions[-1].name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *(f"{self.location}/{version.name}" for version in versions)
        )

    def _attempts(self, pattern: str = "[0-9]*") -> Iterator[Version]:
        """Yield the versions whose folder matches ``pattern``, committed or not, newest first."""
        for match in filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names(pattern))
        ):
            yield Version(
                int(match[1]), match[2], int(match[3] or 0), match[4], match.string
            )

    def _is_finished(self, version: Version) -> bool:
        return self._folder.has(f"{version.name}/_SUCCESS")

    def _live_versions(self) -> list[Version]:
        """Return the latest version and its chain of base versions, oldest first."""
        versions = [self.latest()]
        if versions[0] is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        while versions[0].base:
            versions.insert(0, next(self._attempts(f"{versions[0].base:08d}-*")))
        return versions

    def _age(self) -> str:
        return f"rank() OVER (PARTITION BY {', '.join(f'`{key}`' for key in self.keys)} ORDER BY _layer DESC)"

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        return (
            layers_df.withColumn("_age", F.expr(self._age()))
            .filter("_age = 1")
            .drop("_layer", "_age")
        )


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed keys, and readers merge the changes with the last snapshot. After
    ``compact_after`` writes, the table is compacted into a new snapshot instead, which bounds the cost of a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        super().__init__(spark, location, compact_after)
        self.keys = list(keys)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the keys present in ``keys_of``."""
        if keys_of is None:
            return super().read()
        layers_df = _union_with_layer_index(
            [self._scan(version) for version in self._live_versions()]
        )
        return self._newest(
            lookup(layers_df, keys_of, self.keys, "left_semi", null_safe=True)
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys."""
        if not self.exists():
            self.replace(df, label)
        elif self._snapshot_is_due():
            self.replace(
                self._newest(
                    _union_with_layer_index(
                        [*map(self._scan, self._live_versions()), df]
                    )
                ),
                label,
            )
        elif not self.has(label):
            self._write_changes(df, label)

    def accumulate(
        self, df: DataFrame, agg_exprs: Sequence[Column], label: str
    ) -> None:
        """Aggregate ``df`` into the stored row for each key. ``agg_exprs`` must preserve the schema."""

        def aggregate_by_key(*dfs: DataFrame) -> DataFrame:
            return _union_with_layer_index(dfs).groupBy(*self.keys).agg(*agg_exprs)

        if not self.exists():
            self.replace(aggregate_by_key(df), label)
        elif self._snapshot_is_due():
            self.replace(aggregate_by_key(self.read(), df), label)
        elif not self.has(label):
            changes_df = materialize(aggregate_by_key(df))
            self._write_changes(
                aggregate_by_key(self.read(keys_of=changes_df), changes_df), label
            )

    def _snapshot_is_due(self) -> bool:
        return len(self._live_versions()) >= self.compact_after

    def _write_changes(self, df: DataFrame, label: str | None) -> None:
        self._folder.touch(f"_keys/{','.join(self.keys)}")
        self._write(df, UPSERT, label, self.latest())


def _union_with_layer_index(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, adding each one's index as the ``_layer`` column."""
    indexed_dfs = (
        df.withColumn("_layer", F.lit(index)) for index, df in enumerate(dfs)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indexed_dfs
    )


def state_label(table: Table, job: str, state: Sequence[str]) -> str:
    """Return the latest version's label if it was built from the same input ``state``, otherwise a new label."""
    digest = hashlib.sha256(repr(list(state)).encode()).hexdigest()[:32]
    latest = table.latest()
    if latest and (latest.label or "").endswith(digest):
        return latest.label
    return f"{job}-{latest.number + 1 if latest else 1}-{digest}"


def publish(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Replace the table at ``target`` and read it back. Defaults to a scratch path prefixed with ``name``."""
    table = Table(df.sparkSession, target or scratch_path(df.sparkSession, name))
    table.replace(df)
    return table.read()
