"""Incrementally merge new records into the clean orders without rereading the raw history."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    struct,
    to_json,
    trunc,
    xxhash64,
)

from tillhouse.functions.dates import to_utc_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_null_safe
from tillhouse.orders.clean import (
    ORDER_COLUMNS,
    get_earliest_records,
    is_valid,
    placed_at,
    dedup_sort_key,
    project_with_sale_amount,
)
from tillhouse.orders.feed import order_time
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LOAD_NO, Load, LoadLog, TargetTable
from tillhouse.sources.partitions import filter_partitions, collect_partitions

# No real order is this large, and a million orders below this threshold can be summed without overflow.
OVERSIZED_THRESHOLD = 10**12
PARTITION = ("order_month", LOAD_NO)


def is_oversized() -> Column:
    """Return whether a valid order's amount or quantity is too large to include in totals."""
    return expr(
        f"sale_amount >= {OVERSIZED_THRESHOLD} OR abs(double(quantity)) >= {OVERSIZED_THRESHOLD}"
    )


class OrderStore:
    """Append-only silver tables holding the earliest record for every order ID seen so far.

    ``<name>`` holds the valid orders. An order replaced by an earlier version is recorded as superseded.
    ``<name>_rejected`` holds the invalid orders, which must be retained so that a later, valid duplicate
    is not mistaken for a new order. ``<name>_oversized`` logs, as they arrive, the valid orders that are
    excluded from running totals.
    """

    def __init__(self, catalog: Catalog, name: str = "web_orders_current"):
        self.catalog = catalog
        self.name = name
        self.log = LoadLog(catalog, name)
        self.clean = TargetTable(
            "silver",
            name,
            key=("order_id",),
            partition_by=PARTITION,
            looked_up_by=("order_id",),
        )
        self.rejected = TargetTable(
            "silver",
            f"{name}_rejected",
            partition_by=(LOAD_NO,),
            looked_up_by=("order_id",),
        )
        self.oversized = TargetTable(
            "silver", f"{name}_oversized", partition_by=(LOAD_NO,)
        )

    def orders(self) -> DataFrame:
        """Return the stored clean orders, equivalent to running ``clean_orders`` on all records merged so far."""
        return self.clean.read(self.catalog).selectExpr(*ORDER_COLUMNS)

    def merge(self, records: DataFrame, load_id: str | None = None) -> bool:
        """Merge a batch of records. The result does not depend on how records are batched.

        Merging is idempotent. ``load_id`` is only an optimization: an already applied load is skipped.
        """
        return self.log.apply(
            load_id or uuid.uuid4().hex, lambda load: self.stage(load, records)
        )

    def stage(self, load: Load, records: DataFrame) -> None:
        """Stage the merge of ``records`` in the given load."""
        deduplicated = project_with_sale_amount(
            get_earliest_records(records)
        ).withColumn("order_month", trunc(to_utc_date(order_time()), "month"))
        incoming = load.keep(
            deduplicated.withColumn(
                "checksum", xxhash64(to_json(struct(*ORDER_COLUMNS)))
            )
        )
        upserts, superseded = (
            (incoming, None) if load.is_first else self._contest(load, incoming)
        )
        load.append(self.clean, upserts.filter(is_valid()), deleting=superseded)
        load.append(self.rejected, upserts.filter(~is_valid()))
        load.append(
            self.oversized,
            upserts.filter(is_valid() & is_oversized()).select(*ORDER_COLUMNS),
        )

    def compactions(self) -> int:
        """Return the number of times the store was compacted. Each compaction discards the change history."""
        return self.catalog.silver.published(self.clean.appended.name).number

    def changes_after(self, load_no: int) -> DataFrame:
        """Return clean orders inserted (``sign`` 1) or deleted (-1) by later loads, reading only their partitions."""
        return union_by_name(
            table.read(self.catalog)
            .filter(col(LOAD_NO) > load_no)
            .selectExpr(*ORDER_COLUMNS, f"{sign} AS sign")
            for table, sign in ((self.clean.appended, 1), (self.clean.superseded, -1))
        )

    def _contest(
        self, load: Load, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Deduplicate against stored records, returning the rows to upsert and the clean orders they supersede.

        An incoming record is upserted if its order is new or it sorts before all stored records of that order.
        IDs, timestamps and checksums resolve nearly all incoming records. Full stored records are read only
        for the remainder, and only from the partitions that contain the conflicting records.
        """
        tables = (self.clean, self.rejected)
        full_template = load.as_stored(self.clean, incoming)
        key_template = full_template.select(
            "order_id", "order_ts", "checksum", *PARTITION
        )
        existing_keys = union_by_name(
            load.matching(table, incoming, like=key_template) for table in tables
        )
        incoming_keys = incoming.select("order_id", placed_at(), "checksum").toDF(
            "order_id", "new_time", "new_checksum"
        )
        keep_existing = (placed_at() < col("new_time")) | (
            col("checksum") == col("new_checksum")
        )
        joined = join_null_safe(existing_keys, incoming_keys, ["order_id"])
        matches = load.keep(
            joined.select("order_id", *PARTITION, keep_existing.alias("holds"))
        )

        upsert_candidates = join_null_safe(
            incoming, matches.filter("holds"), ["order_id"], "left_anti"
        )
        conflicts = matches.filter("NOT holds")
        partitions = collect_partitions(conflicts, PARTITION)
        if not partitions:
            return load.keep(upsert_candidates), None
        existing_dfs = (
            load.matching(table, conflicts, like=load.as_stored(table, incoming))
            for table in tables
        )
        pruned_dfs = (
            filter_partitions(df, PARTITION, partitions) for df in existing_dfs
        )
        combined = union_by_name([upsert_candidates, *pruned_dfs], fill_missing=True)
        # Only stored records have a load number, so sorting nulls last breaks ties in their favour.
        row_number = F.row_number().over(
            Window.partitionBy("order_id").orderBy(
                dedup_sort_key(), asc_nulls_last(LOAD_NO)
            )
        )
        ranked = load.keep(combined.withColumn("place", row_number))
        upserts = ranked.filter(f"place = 1 AND {LOAD_NO} IS NULL").select(
            *incoming.columns
        )
        return upserts, ranked.filter(f"place > 1 AND {LOAD_NO} IS NOT NULL").filter(
            is_valid()
        )
