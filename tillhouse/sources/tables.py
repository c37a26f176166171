"""Access to input tables by name. Jobs accept any ``Tables``: a folder, database, catalog layer or dict."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import SCHEMAS

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


class NotAStreamError(ValueError):
    """Raised on an attempt to stream a snapshot table, which is fully overwritten on refresh."""


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


# Input to the named queries: the path of a ``ParquetFolder``, or any ``Tables``.
Source = str | Tables


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or directory ``<name>.parquet`` per table.

    Known tables are read with their declared schema, which avoids a schema inference job per table.
    Set ``as_found`` to infer the schema from the files instead.
    """

    spark: SparkSession
    path: str
    as_found: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS and not self.as_found:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, including files added to its directory later."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **file_stream_options(max_files_per_batch)
        )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")


@dataclass(frozen=True)
class Database:
    """The tables of a database in Spark's catalog. ``renamed`` maps logical table names to physical ones."""

    spark: SparkSession
    name: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    snapshots: Collection[str] = ()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        if name in self.snapshots:
            raise NotAStreamError(
                f"{self._qualified(name)} is a snapshot: a stream would count each new copy again"
            )
        return self.spark.readStream.options(**file_stream_options()).table(
            self._qualified(name)
        )

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{self.renamed.get(name, name)}"


def open_tables(
    spark: SparkSession, source: Source, *, as_found: bool = False
) -> Tables:
    """Resolve a source to ``Tables``, wrapping a path in a ``ParquetFolder``."""
    return (
        ParquetFolder(spark, str(source), as_found)
        if isinstance(source, str | PathLike)
        else source
    )


def open_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one source table as a stream. A dict source must already contain streaming DataFrames."""
    tables = open_tables(spark, source)
    return tables[name] if isinstance(tables, Mapping) else tables.stream(name)


def file_stream_options(max_files: int | None = None) -> dict[str, int | str]:
    """Return options that cap a micro-batch by file count (if given) or size, and lift the file age limit."""
    batch_limit = (
        {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        if max_files is None
        else {"maxFilesPerTrigger": max_files}
    )
    # By default Spark skips files with a timestamp over a week older than the newest file it has seen.
    return {**batch_limit, "maxFileAge": "36500d"}
