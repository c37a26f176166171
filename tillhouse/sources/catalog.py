"""Table storage in three medallion layers: bronze (raw), silver (cleaned) and gold (reporting).

Overwriting plain files in place would expose partial writes to readers and lose the table on failure.
Each table therefore has two directories, ``<root>/<layer>/<table>/blue`` and ``green``. A new version
is staged in the inactive one, can be audited there, and is published by writing a small manifest next
to it. A new session needs only these manifests. Published tables are available in SQL as
``<catalog>_<layer>.<table>``.

A large table with row-level updates is a merge-on-read view over two append-only tables:
``<table>_versions`` anti-joined with ``<table>_superseded``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from tillhouse.sources.files import SharedPath
from tillhouse.sources.metastore import (
    KEY_HASH,
    ExternalTable,
    create_database,
    create_anti_join_view,
)
from tillhouse.sources.partitions import Partition, partition_values
from tillhouse.sources.scratch import is_local, new_scratch_path
from tillhouse.sources.tables import file_stream_options

LAYERS = ("bronze", "silver", "gold")
TABLE_FOLDERS = ("blue", "green")
VERSIONS, SUPERSEDED = "_versions", "_superseded"
# Uniquely identifies a row version within its table.
ROW_ID = "row_id"
# Used unless the session configures a codec. Spark's default, Snappy, produces much larger files.
PARQUET_CODEC = "zstd"


class SchemaChangeError(ValueError):
    """Raised when a write would change the schema of an existing table."""


class MissingTableError(LookupError):
    """Raised when a table is read before any job has published it."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one complete write of a table. The highest published version number is current."""

    table: str
    number: int
    schema: StructType
    file_format: str
    partition_by: Sequence[str] = ()
    buckets: int = 0

    @property
    def folder(self) -> str:
        return TABLE_FOLDERS[self.number % 2]

    def to_note(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_note(cls, manifest: dict) -> TableVersion:
        return cls(**{**manifest, "schema": StructType.fromJson(manifest["schema"])})


class StagedWrite(NamedTuple):
    """A fully written table version that is not yet visible to readers."""

    version: TableVersion
    row_count: int


class Catalog:
    """A named set of bronze, silver and gold layers. ``root`` defaults to a directory in the Spark warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.root = SharedPath(
            spark, root or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
        ).absolute()
        if root is None and self.root.uri.startswith("file:") and not is_local(spark):
            raise ValueError(
                f"{self.root.uri} is a folder of this machine: name a root that all executors share"
            )
        self.layers = {
            layer: Layer(spark, f"{name}_{layer}", self.root / layer, file_format)
            for layer in LAYERS
        }
        self.bronze, self.silver, self.gold = self.layers.values()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Catalog:
        """Create an empty catalog in the scratch directory, for runs that only need temporary tables."""
        return cls(spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark))

    def job_folder(self, job: str) -> SharedPath:
        """Return an incremental job's checkpoint directory, located alongside its output tables."""
        return self.root / "_jobs" / _validate_identifier(job)

    def jobs(self) -> list[str]:
        """List the names of the incremental jobs that have run on this catalog."""
        return (self.root / "_jobs").names()

    def attach(self) -> None:
        """Register every stored table for SQL access, for sessions without a persistent metastore."""
        for layer in self.layers.values():
            for table in layer.tables():
                layer.register(layer.published(table))


@dataclass(frozen=True)
class Layer:
    """One layer of a catalog. ``layer[name]`` reads a table, so a layer can be used as ``Tables``."""

    spark: SparkSession
    database: str
    root: SharedPath
    file_format: str

    def __contains__(self, table: str) -> bool:
        return any(map(self._latest, (table, table + SUPERSEDED)))

    def __getitem__(self, table: str) -> DataFrame:
        if self._latest(table + SUPERSEDED):
            return self.still_current(table, self[table + VERSIONS])
        return self.read(self.published(table))

    def still_current(self, table: str, versions_df: DataFrame) -> DataFrame:
        """Filter superseded rows out of ``versions_df``, a subset of ``<table>_versions``."""
        return versions_df.join(self[table + SUPERSEDED], ROW_ID, "left_anti").select(
            *versions_df.columns
        )

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return [
            name for name in self.root.names() if _is_identifier(name) and name in self
        ]

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_identifier(table)}"

    def published(self, table: str) -> TableVersion:
        """Return the latest published version of a table."""
        version = self._latest(table)
        if version is None:
            raise MissingTableError(f"{self.qualified(table)} has not been written yet")
        return version

    def location(self, version: TableVersion) -> SharedPath:
        """Return the data directory of a version."""
        return self.root / _validate_identifier(version.table) / version.folder

    def read(self, version: TableVersion) -> DataFrame:
        """Read a published or staged version."""
        return self.spark.read.load(
            self.location(version).uri, version.file_format, version.schema
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table that a stream appends to as a streaming source for downstream jobs."""
        version = self.published(table)
        reader = self.spark.readStream.options(**file_stream_options())
        return reader.load(
            self.location(version).uri, version.file_format, version.schema
        )

    def write(self, table: str, rows: DataFrame, **write_options) -> int:
        """Create or overwrite a table and return the number of rows written. See ``draft`` for options."""
        staged = self.draft(table, rows, **write_options)
        self.publish(staged.version)
        return staged.row_count

    def draft(
        self,
        table: str,
        rows: DataFrame,
        *,
        replace_schema: bool = False,
        partition_by: Sequence[str] = (),
        bucketed: bool = False,
    ) -> StagedWrite:
        """Stage the next version of a table without publishing it.

        Changes to the published column names or types are rejected before anything is written,
        unless ``replace_schema`` is set. A ``bucketed`` table is bucketed by ``key_hash`` with one
        bucket per cluster core, so that joins on that column do not shuffle it.
        """
        latest = self._latest(table)
        if latest and not replace_schema:
            rows = self._in_shape_of(latest, rows)
        number = latest.number + 1 if latest else 0
        num_buckets = self.spark.sparkContext.defaultParallelism if bucketed else 0
        version = TableVersion(
            table,
            number,
            rows.schema.toNullable(),
            self.file_format,
            partition_by,
            num_buckets,
        )
        observation = Observation()
        self._save(
            version,
            _repartition_for_write(version, rows).observe(
                observation, expr("count(*) AS row_count")
            ),
        )
        return StagedWrite(version, observation.get["row_count"])

    def publish(self, version: TableVersion) -> None:
        """Make a version visible to readers. This operation is idempotent."""
        version = replace(version, schema=version.schema.toNullable())
        self._note(version.table, version.folder).write_text(
            json.dumps(version.to_note())
        )
        self.register(version)

    def write_partitions(
        self, table: str, rows: DataFrame, partitions: Iterable[Partition] = ()
    ) -> None:
        """Overwrite only those partitions of a published table that are present in ``rows``.

        Any explicitly listed ``partitions`` are always overwritten: those with no new rows are truncated.
        """
        version = self.published(table)
        self.register(version, again=False)
        name = self.qualified(table)
        rows = _repartition_for_write(version, self._in_shape_of(version, rows)).to(
            self.spark.table(name).schema
        )
        observation = Observation()
        written_partitions = collect_set(partition_values(version.partition_by)).alias(
            "partitions"
        )
        rows.observe(observation, written_partitions).write.insertInto(
            name, overwrite=True
        )
        for partition in set(map(tuple, partitions)) - set(
            map(tuple, observation.get["partitions"])
        ):
            self._external(version).empty_partition(partition)

    def register(self, version: TableVersion, *, again: bool = True) -> None:
        """Register a version in the metastore, creating the layer's database if needed."""
        create_database(self.spark, self.database, self.root.uri)
        self._external(version).register(again=again)
        if version.table.endswith(SUPERSEDED):
            view = version.table.removesuffix(SUPERSEDED)
            self.register(self.published(view + VERSIONS), again=False)
            create_anti_join_view(
                self.spark,
                *map(self.qualified, (view, view + VERSIONS, version.table)),
                ROW_ID,
            )

    def _external(self, version: TableVersion) -> ExternalTable:
        name = self.qualified(version.table)
        location = self.location(version).uri
        layout = (
            version.schema,
            version.file_format,
            version.partition_by,
            version.buckets,
        )
        return ExternalTable(self.spark, name, location, *layout)

    def _save(self, version: TableVersion, rows: DataFrame) -> None:
        writer = (
            rows.write.format(version.file_format)
            .partitionBy(*version.partition_by)
            .mode("overwrite")
        )
        writer = writer.options(
            partitionOverwriteMode="static", path=self.location(version).uri
        )
        if version.file_format == "parquet":
            codec = self.spark.conf.get(
                "spark.sql.parquet.compression.codec", PARQUET_CODEC
            )
            writer = writer.option("compression", codec)
        if version.buckets:
            # bucketBy requires saveAsTable, so write through a temporary external table. Dropping it keeps the files.
            temp_table = self.qualified(f"draft_{uuid.uuid4().hex}")
            create_database(self.spark, self.database, self.root.uri)
            writer.bucketBy(version.buckets, KEY_HASH).saveAsTable(temp_table)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save()

    def _latest(self, table: str) -> TableVersion | None:
        # Skip a corrupt manifest and fall back to the other version.
        manifests = filter(
            None, (self._note(table, folder).read_json() for folder in TABLE_FOLDERS)
        )
        return max(
            map(TableVersion.from_note, manifests),
            key=lambda version: version.number,
            default=None,
        )

    def _note(self, table: str, folder: str) -> SharedPath:
        return self.root / _validate_identifier(table) / f"{folder}.json"

    def _in_shape_of(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        """Reorder columns to match a version's schema. Raises ``SchemaChangeError`` listing any mismatched columns."""
        old_types = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        new_types = dict(rows.dtypes)
        changes = [
            f"{name} ({old_types.get(name, 'absent')} -> {new_types.get(name, 'absent')})"
            for name in old_types | new_types
            if old_types.get(name) != new_types.get(name)
        ]
        if changes:
            name = self.qualified(version.table)
            raise SchemaChangeError(
                f"the write would change columns of {name}: {', '.join(changes)}"
            )
        return rows.to(version.schema)


def _repartition_for_write(version: TableVersion, rows: DataFrame) -> DataFrame:
    """Repartition to one task per bucket. If unbucketed, rebalance to merge small partitions and split skewed ones."""
    if version.buckets:
        return rows.repartition(version.buckets, KEY_HASH)
    return (
        rows.hint("rebalance", *version.partition_by) if version.partition_by else rows
    )


def _is_identifier(name: str) -> bool:
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def _validate_identifier(name: str) -> str:
    if not _is_identifier(name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits and underscores"
        )
    return name
