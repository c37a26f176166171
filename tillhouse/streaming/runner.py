"""Start streaming jobs with checkpoints stored alongside their output tables.

Every job takes a trigger interval, ``every``. By default it processes all available data and stops;
with an interval such as ``"5 minutes"`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.catalog import Catalog, Layer, TableVersion
from tillhouse.sources.loads import Load, LoadLog, LostProgressError, TargetTable

SINK_LOG = "_spark_metadata"
# Partition column added to an append stream's target table when the table is rewritten.
BATCH_NO = "_batch_no"


def start_append_stream(
    catalog: Catalog, target: TargetTable, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink exposes a batch's files only after the batch commits."""
    layer = catalog.layers[target.layer]
    if target.name in layer and BATCH_NO in layer.published(target.name).partition_by:
        return _start_query(
            catalog,
            target.name,
            _create_partition_writer(layer, target.name, stream),
            has_output=True,
            every=every,
        )
    version = TableVersion(target.name, 0, stream.schema, layer.file_format)
    location = layer.location(version)
    has_output = bool((location / SINK_LOG).names())
    writer = stream.writeStream.format(layer.file_format).option("path", location.uri)
    query = _start_query(
        catalog, target.name, writer, has_output=has_output, every=every
    )
    layer.publish(version)
    return query


def rewrite_table(layer: Layer, table: str, df: DataFrame) -> None:
    """Overwrite a table with corrected rows while allowing its append stream to resume.

    Spark's file sink tracks only its own files, so its rows are moved to one partition keyed by its last
    batch ID, and each later batch adds a partition. Downstream streams see all rewritten rows as new.
    """
    version = layer.published(table)
    sink_log = layer.location(version) / SINK_LOG
    if not sink_log.exists():
        layer.write(table, df, partition_by=version.partition_by)
    elif not layer[table].isEmpty():
        last_batch_id = max(
            int(name.removesuffix(".compact")) for name in sink_log.names()
        )
        layer.write(
            table,
            df.withColumn(BATCH_NO, lit(last_batch_id)),
            replace_schema=True,
            partition_by=[BATCH_NO],
        )


def start_incremental_loads(
    catalog: Catalog,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[Load, DataFrame], object],
    every: str | None = None,
    afterwards: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Apply each micro-batch as an idempotent load, so a batch replayed after a restart is not counted twice."""
    log = LoadLog(catalog, job_name)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not log.apply(
            f"batch-{batch_id:010d}", lambda load: process_batch(load, batch)
        ):
            # A stateful query commits its state only when the batch is consumed, so consume skipped batches too.
            batch.write.format("noop").mode("overwrite").save()
        afterwards()

    writer = stream.writeStream.outputMode("update").foreachBatch(apply_batch)
    has_output = any(load_id.startswith("batch-") for load_id in log.applied())
    return _start_query(catalog, job_name, writer, has_output=has_output, every=every)


def _create_partition_writer(
    layer: Layer, table: str, stream: DataFrame
) -> DataStreamWriter:
    """Create a writer that adds one partition per batch to a rewritten table. A replayed batch overwrites its partition."""
    version = replace(
        layer.published(table), schema=stream.withColumn(BATCH_NO, lit(0)).schema
    )
    layer.publish(version)
    partition_specs = (name.partition("=") for name in layer.location(version).names())
    last_rewritten_batch_id = min(
        int(value) for column, _, value in partition_specs if column == BATCH_NO
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > last_rewritten_batch_id:
            layer.write_partitions(table, batch.withColumn(BATCH_NO, lit(batch_id)))

    return stream.writeStream.foreachBatch(write_batch)


def _start_query(
    catalog: Catalog,
    job_name: str,
    writer: DataStreamWriter,
    *,
    has_output: bool,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query.

    Raises ``LostProgressError`` if the job has output but no checkpoint. Batch IDs would
    otherwise restart at 0, and the sink would silently skip those batches as already written.
    """
    checkpoint = catalog.job_folder(job_name) / "checkpoint"
    if has_output and not (checkpoint / "offsets").names():
        raise LostProgressError(
            f"{job_name} has output but no checkpoint at {checkpoint.uri}"
        )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start(
        queryName=f"{catalog.name}_{job_name}", checkpointLocation=checkpoint.uri
    )
