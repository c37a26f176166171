"""Apply each load of an incremental job exactly once, to all of the job's tables or to none.

A load stages its new rows and writes a pending commit record before modifying any table. A run that
fails before writing the record leaves the tables unchanged; if it fails afterwards, the next run
completes the commit. Concurrent runs of the same job are not supported.

History tables are partitioned by ``load_no``, and a load only appends partitions to them. Deletes are
recorded as tombstones in the superseded table and lookups use bucketing, so the history is neither
rewritten nor shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct, to_json, xxhash64

from tillhouse.operators.joins import can_broadcast, join_null_safe
from tillhouse.sources.catalog import (
    ROW_ID,
    SUPERSEDED,
    VERSIONS,
    Catalog,
    TableVersion,
)
from tillhouse.sources.metastore import KEY_HASH
from tillhouse.sources.scratch import materialize_briefly

LOAD_NO = "load_no"
# Sentinel for all loads up to the last compaction. Regular loads are numbered from 1.
COMPACTED_LOAD_NO = 0
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class LostProgressError(RuntimeError):
    """Raised when a job has existing output but its checkpoint is missing."""


@dataclass(frozen=True)
class TargetTable:
    """A table maintained by an incremental job.

    A table partitioned by load supports row-level deletes if it has a ``key``, and lookups on the
    ``looked_up_by`` columns, whose hash is the bucketing key.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    @property
    def is_versioned(self) -> bool:
        return bool(self.key) and LOAD_NO in self.partition_by

    @property
    def appended(self) -> TargetTable:
        """The append-only table holding every row ever inserted."""
        return (
            replace(self, name=self.name + VERSIONS, key=())
            if self.is_versioned
            else self
        )

    @property
    def superseded(self) -> TargetTable:
        """The tombstone table holding the rows deleted since the last compaction."""
        return TargetTable(self.layer, self.name + SUPERSEDED, partition_by=(LOAD_NO,))

    def read(self, catalog: Catalog) -> DataFrame:
        return catalog.layers[self.layer][self.name]

    def contents(self, catalog: Catalog) -> DataFrame:
        """Read the table without its load metadata columns."""
        return self.read(catalog).drop(KEY_HASH, ROW_ID, LOAD_NO)


class LoadLog:
    """Commit log that tracks which loads of a job have been applied to its tables."""

    def __init__(self, catalog: Catalog, job: str):
        self.catalog = catalog
        self.folder = catalog.job_folder(job)
        self._applied = self.folder / "applied"
        self._pending = self.folder / "pending.json"
        self._registered: set[str] = set()

    def applied(self) -> list[str]:
        """Return the IDs of all applied loads, sorted lexicographically."""
        self.finish_pending()
        return self._applied.names()

    def count(self) -> int:
        """Return the count of applied loads, which is also the latest load number."""
        self.finish_pending()
        return self._applied.count()

    def latest(self) -> str:
        """Return the ID of the most recently applied load, or an empty string if there is none."""
        self.finish_pending()
        return (self._pending.read_json() or {}).get("load_id", "")

    def apply(self, load_id: str, stage_changes: Callable[[Load], object]) -> bool:
        """Run ``stage_changes`` on a new load and commit it. Returns False if the ID was already applied."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"{load_id!r} is not a valid load id: use letters, digits, '_', '.' and '-'"
            )
        load_no = self.count() + 1
        if (self._applied / load_id).exists():
            return False
        with Load(self, load_id, load_no) as load:
            stage_changes(load)
        pending = {"load_id": load_id, "drafts": load.drafts, "patches": load.patches}
        self._pending.write_text(json.dumps(pending))
        self._finish(**pending)
        return True

    def staging_path(self, table: str) -> str:
        """Return the staging path for a table's new partitions, which cannot overwrite their own input files."""
        return (self.folder / "staged" / table).uri

    def with_buckets(self, target: TargetTable) -> tuple[DataFrame, int]:
        """Return a table and its bucket count. Reads via the metastore, as Spark otherwise ignores bucketing."""
        layer = self.catalog.layers[target.layer]
        version = layer.published(target.name)
        # Refresh only once: another session may have added partitions before this job started, but not since.
        layer.register(version, again=target.name not in self._registered)
        self._registered.add(target.name)
        return layer.spark.table(layer.qualified(target.name)), version.buckets

    def finish_pending(self) -> None:
        """Complete any pending commit left by an interrupted run."""
        pending = self._pending.read_json()
        if pending and not (self._applied / pending["load_id"]).exists():
            self._finish(**pending)

    def _finish(self, load_id: str, drafts: list, patches: list) -> None:
        for layer_name, manifest in drafts:
            self.catalog.layers[layer_name].publish(TableVersion.from_note(manifest))
        for layer_name, table in patches:
            layer = self.catalog.layers[layer_name]
            staged_df = self.catalog.spark.read.schema(
                layer.published(table).schema
            ).parquet(self.staging_path(table))
            layer.write_partitions(table, staged_df)
        (self._applied / load_id).write_text("")


class Load(ExitStack):
    """The staged changes of one load, at most one per table. The first load creates the job's tables."""

    def __init__(self, log: LoadLog, load_id: str, load_no: int):
        super().__init__()
        self.id = load_id
        self.number = load_no
        self.is_first = load_no == 1
        self.drafts: list[tuple[str, dict]] = []
        self.patches: list[tuple[str, str]] = []
        self._log = log

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse across changes until the load has been staged."""
        return self.enter_context(materialize_briefly(rows))

    def stored(self, target: TargetTable, like: DataFrame) -> DataFrame:
        """Return the rows that existed before this load, with the columns of ``like``. Empty on the first load."""
        return (
            like.limit(0)
            if self.is_first
            else target.read(self._log.catalog).select(*like.columns)
        )

    def matching(
        self, target: TargetTable, batch_df: DataFrame, like: DataFrame
    ) -> DataFrame:
        """Return the ``stored`` rows that match the batch's lookup keys, including null keys.

        Only the key hashes are broadcast or shuffled, so rare hash collisions can return extra rows.
        The batch's key columns must have the same types as the stored ones.
        """
        if self.is_first:
            return like.limit(0)
        history_df, num_buckets = self._log.with_buckets(target.appended)
        hashes_df = batch_df.select(_key_hash(target))
        lookup_df = (
            hashes_df
            if can_broadcast(hashes_df)
            else hashes_df.distinct().repartition(num_buckets, KEY_HASH)
        )
        matched_df = history_df.join(lookup_df, KEY_HASH, "left_semi")
        if target.is_versioned:
            matched_df = self._log.catalog.layers[target.layer].still_current(
                target.name, matched_df
            )
        return matched_df.select(*like.columns)

    def replace(self, target: TargetTable, rows: DataFrame) -> None:
        """Stage a full overwrite of the table."""
        layer = self._log.catalog.layers[target.layer]
        if self.is_first and target.name in layer:
            raise LostProgressError(
                f"{layer.qualified(target.name)} exists, but {self._log.folder.uri} lists no load"
            )
        staged = layer.draft(
            target.name,
            rows,
            partition_by=target.partition_by,
            bucketed=bool(target.looked_up_by),
        )
        self.drafts.append((target.layer, staged.version.to_note()))

    def upsert(
        self, target: TargetTable, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` into a small table by key, rewriting the whole table.

        ``keys`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to compute.
        """
        keys = (rows if keys is None else keys).select(*target.key)
        unchanged_df = join_null_safe(
            self.stored(target, like=rows), keys, target.key, "left_anti"
        )
        self.replace(target, unchanged_df.unionByName(rows))

    def replace_partitions(self, target: TargetTable, rows: DataFrame) -> None:
        """Stage an overwrite of the partitions present in ``rows``."""
        if self.is_first:
            self.replace(target, rows)
        else:
            rows.write.mode("overwrite").parquet(self._log.staging_path(target.name))
            self.patches.append((target.layer, target.name))

    def as_stored(self, target: TargetTable, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the load metadata columns that ``append`` writes."""
        metadata_columns = {KEY_HASH: _key_hash(target)} if target.looked_up_by else {}
        if target.is_versioned:
            metadata_columns[ROW_ID] = concat(
                lit(f"{self.number}:"),
                to_json(struct(*target.key), TIMESTAMP_FORMAT_OPTIONS),
            )
        return rows.withColumns({**metadata_columns, LOAD_NO: lit(self.number)})

    def append(
        self, target: TargetTable, rows: DataFrame, deleting: DataFrame | None = None
    ) -> None:
        """Append ``rows`` to a table partitioned by load, and tombstone the complete stored rows in ``deleting``."""
        rows = self.as_stored(target, rows)
        self.replace_partitions(target.appended, rows)
        if target.is_versioned and self.is_first:
            self.replace(target.superseded, rows.limit(0))
        elif deleting is not None:
            self.append(target.superseded, deleting.select(*rows.columns))


def compact(catalog: Catalog) -> list[str]:
    """Compact small per-load partitions, purge superseded rows, and return the tables' qualified names.

    Every table partitioned by load is rewritten, so no job may run on the catalog concurrently.
    """
    for job in catalog.jobs():
        LoadLog(catalog, job).finish_pending()
    compacted_tables = []
    for layer in catalog.layers.values():
        # Truncate tombstone tables last, after the rows they refer to have been purged.
        for table in sorted(layer.tables(), key=lambda name: name.endswith(SUPERSEDED)):
            version = layer.published(table)
            if LOAD_NO in version.partition_by:
                df = (
                    layer[table].limit(0)
                    if table.endswith(SUPERSEDED)
                    else layer[table.removesuffix(VERSIONS)]
                )
                write_options = {
                    "partition_by": version.partition_by,
                    "bucketed": version.buckets > 0,
                }
                layer.write(
                    table,
                    df.withColumn(LOAD_NO, lit(COMPACTED_LOAD_NO)),
                    **write_options,
                )
                compacted_tables.append(layer.qualified(table))
    return compacted_tables


def _key_hash(target: TargetTable) -> Column:
    return xxhash64(*target.looked_up_by).alias(KEY_HASH)
