"""Ingest JSON Lines order files from the landing folder into bronze exactly once."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import create_small_df
from tillhouse.orders.feed import column_names, parse_lines
from tillhouse.orders.fields import (
    FieldObservation,
    SavedSchema,
    is_compatible_type,
    merge_inferred_fields,
    count_field_types,
)
from tillhouse.orders.landing import list_skipped_files, stream_lines
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LOAD_NO, Load, LoadLog, TargetTable
from tillhouse.streaming.runner import (
    BATCH_NO,
    start_append_stream,
    start_incremental_loads,
)

log = logging.getLogger(__name__)

BRONZE_ORDERS = TargetTable("bronze", "web_orders_stream")
BRONZE_FIELD_VALUES = TargetTable(
    "bronze", "landed_order_values", partition_by=(LOAD_NO,)
)
SOURCE_PATH = "_source_path"
# More fields than this suggests that data values are being used as JSON keys, which must not become columns.
MAX_FEED_FIELDS = 1_000
FIELD_REPORT_SCHEMA = (
    "field_name string, stored_type string, inferred_type string, added boolean,"
    " value_count bigint, rejected_values bigint"
)


class OrderIngest:
    """Ingests a landing folder and its subfolders into the bronze order table.

    Files are assumed to be immutable: a file overwritten in place is not reprocessed.
    Once a load has run with ``with_path``, records also include the full source file path.
    """

    def __init__(self, catalog: Catalog, landing: str, with_path: bool = False):
        self.catalog = catalog
        self.landing = landing
        self.with_path = with_path or (
            BRONZE_ORDERS.name in catalog.bronze and SOURCE_PATH in self.table().columns
        )
        self.schema = SavedSchema(catalog.job_folder(BRONZE_ORDERS.name) / "schema")

    def run(self) -> int:
        """Ingest all available files, stop, and return the table's total row count."""
        self.start().awaitTermination()
        return self.table().count()

    def start(
        self, every: str | None = None, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume ingestion with the saved schema. Log files that Spark skips because of their names."""
        for path in list_skipped_files(self.catalog.spark, self.landing):
            log.warning(
                "%s is not loaded: Spark skips names that start with '_' or '.'. Rename it",
                path,
            )
        lines = with_lineage(
            stream_lines(self.catalog.spark, self.landing, max_files_per_batch)
        )
        lineage_columns = [
            "_ingested_at",
            "_source_file",
            *[SOURCE_PATH] * self.with_path,
        ]
        records = parse_lines(lines, *lineage_columns, fields=self.schema.current())
        return start_append_stream(self.catalog, BRONZE_ORDERS, records, every)

    def table(self) -> DataFrame:
        """Return all ingested records. A field is null in rows ingested before it was added."""
        return BRONZE_ORDERS.read(self.catalog).drop(BATCH_NO)

    def add_fields(self, fields: Mapping[str, str]) -> None:
        """Add fields (name to type) to the schema, effective from the next start. Existing rows are not backfilled."""
        self.schema.widen(fields)

    def adopt_new_fields(self) -> list[FieldObservation]:
        """Evolve the saved schema by adding unknown fields from new files, with their inferred types.

        Only files not scanned by an earlier call are read. A field's type is fixed once added, so call
        ``add_fields`` with a wider type first if the initial values are unrepresentative. Returns an
        observation for every saved field, and logs fields with values incompatible with their type.
        """
        progress_file = (
            self.catalog.job_folder(BRONZE_FIELD_VALUES.name) / "adopted.json"
        )
        processed_load_no = (progress_file.read_json() or {}).get(LOAD_NO, 0)
        latest_load_no = self._count_new_values()
        inferred_types, type_counts = {}, []
        if latest_load_no > processed_load_no:
            field_stats = BRONZE_FIELD_VALUES.read(self.catalog).filter(
                col(LOAD_NO) > processed_load_no
            )
            fields = (
                merge_inferred_fields(field_stats)
                .select("field_name", "data_type")
                .orderBy("field_name")
            )
            inferred_types = dict(fields.take(MAX_FEED_FIELDS + 1))
            if len(self.schema.current() | inferred_types) > MAX_FEED_FIELDS:
                raise ValueError(
                    f"the feed has over {MAX_FEED_FIELDS} fields; name the wanted ones with add_fields"
                )
            type_counts = (
                field_stats.groupBy("field_name", "data_type")
                .sum("value_count")
                .collect()
            )

        old_schema = self.schema.current()
        new_schema = self.schema.widen(inferred_types)
        rejected_counts = Counter()
        for name, data_type, count in type_counts:
            if count and not is_compatible_type(new_schema[name], data_type):
                rejected_counts[name] += count
        for name, count in rejected_counts.items():
            log.warning(
                "field %s is read as %s and rejects %d values; see _corrupt_record",
                name,
                new_schema[name],
                count,
            )
        progress_file.write_text(json.dumps({LOAD_NO: latest_load_no}))
        return [
            FieldObservation(
                name,
                stored_type,
                inferred_types.get(name),
                name not in old_schema,
                rejected_counts[name],
            )
            for name, stored_type in new_schema.items()
        ]

    def run_adopting(self) -> DataFrame:
        """Run ``adopt_new_fields``, then ingest. Return the observations with each field's non-null count in the table."""
        observations = self.adopt_new_fields()
        self.start().awaitTermination()
        columns = column_names(observation.field_name for observation in observations)
        value_counts = (
            self.table()
            .agg(*(F.count(f"`{name.replace('`', '``')}`") for name in columns))
            .first()
        )
        rows = [
            (*metadata, count, rejected)
            for (*metadata, rejected), count in zip(
                observations, value_counts, strict=True
            )
        ]
        return create_small_df(self.catalog.spark, rows, FIELD_REPORT_SCHEMA)

    def _count_new_values(self) -> int:
        """Append value counts per field and data type for new files, and return the latest load number."""

        def append_type_counts(load: Load, lines: DataFrame) -> None:
            load.append(BRONZE_FIELD_VALUES, count_field_types(lines))

        lines = stream_lines(self.catalog.spark, self.landing)
        start_incremental_loads(
            self.catalog, BRONZE_FIELD_VALUES.name, lines, append_type_counts
        ).awaitTermination()
        return LoadLog(self.catalog, BRONZE_FIELD_VALUES.name).count()


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add ingestion time and source file lineage columns, using names that cannot collide with feed fields."""
    renamed = lines.withColumnsRenamed(
        {"source_file": "_source_file", "source_path": SOURCE_PATH}
    )
    return renamed.withColumn("_ingested_at", current_timestamp())
