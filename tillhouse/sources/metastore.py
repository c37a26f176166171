"""Register tables in the metastore. All tables are external, so dropping one never deletes its files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.partitions import Partition

# Table property that marks a table as created by tillhouse and holds a digest for detecting definition changes.
DEFINITION_PROPERTY = "tillhouse.definition"
# Bucketing column used by all bucketed tables.
KEY_HASH = "key_hash"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_to_sql_literal(location)}"
    )


def create_anti_join_view(
    spark: SparkSession, name: str, left: str, right: str, join_key: str
) -> None:
    """Create a view that anti-joins table ``left`` with table ``right``, if the view does not exist."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT * FROM {left} ANTI JOIN {right} USING ({join_key})"
    )


@dataclass(frozen=True)
class ExternalTable:
    """Metastore definition of an external table over a directory of data files."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    file_format: str
    partition_by: Sequence[str] = ()
    buckets: int = 0

    def register(self, *, again: bool = True) -> None:
        """Register the table. If ``again`` is false, an unchanged table's location and partitions are not refreshed.

        A table whose definition is unchanged is altered atomically, so it stays available to dashboards
        and keeps its grants. Otherwise it is dropped and recreated.
        """
        definition = f"({self.schema.toDDL()}) USING {self.file_format} OPTIONS (partitionOverwriteMode 'dynamic')"
        if self.partition_by:
            definition += f" PARTITIONED BY ({', '.join(self.partition_by)})"
        if self.buckets:
            definition += f" CLUSTERED BY ({KEY_HASH}) INTO {self.buckets} BUCKETS"
        # The metastore stores a location per partition, so a partitioned table must be recreated when it moves.
        digest_input = definition + self.location if self.partition_by else definition
        digest = hashlib.sha256(digest_input.encode()).hexdigest()

        registered_digest = self._registered_digest()
        if registered_digest == digest and not again:
            return
        if registered_digest == digest:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(self.location)}"
            )
        else:
            if registered_digest:
                self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(
                f"CREATE TABLE {self.name} {definition} LOCATION {_to_sql_literal(self.location)}"
                f" TBLPROPERTIES ('{DEFINITION_PROPERTY}' = '{digest}')"
            )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def empty_partition(self, partition: Partition) -> None:
        """Truncate one partition of the registered table by overwriting it with no rows."""
        partition_spec = ", ".join(
            f"{column} = {_to_sql_literal(value)}"
            for column, value in zip(self.partition_by, partition)
        )
        nulls = ", ".join(
            "NULL" for column in self.schema.names if column not in self.partition_by
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def _registered_digest(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if DEFINITION_PROPERTY not in properties:
            raise ValueError(
                f"{self.name} is taken by a table that this catalog did not create"
            )
        return properties[DEFINITION_PROPERTY]


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
