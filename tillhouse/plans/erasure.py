"""Erase customer PII from bronze and silver, preserving all rows, keys and amounts. Gold is unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tillhouse.functions.text import normalize_text
from tillhouse.operators.frames import run_concurrently, create_small_df
from tillhouse.operators.joins import look_up
from tillhouse.orders.book import OrderStore
from tillhouse.orders.feed import CORRUPT_RECORD, buyer
from tillhouse.plans.stages import SILVER_ORDERS
from tillhouse.sales.dimensions import CUSTOMER
from tillhouse.sales.enrich import CUSTOMER_ATTRIBUTES, SILVER_SALES
from tillhouse.sources.catalog import Catalog, Layer
from tillhouse.sources.scratch import materialize_briefly
from tillhouse.streaming.ingest import BRONZE_ORDERS
from tillhouse.streaming.monitors import FILE_REPORT, LATENESS_REPORT
from tillhouse.streaming.orders import TAGGED_ORDERS
from tillhouse.streaming.runner import rewrite_table
from tillhouse.streaming.sessions import SESSIONS

# Bronze table of order records copied from a source table rather than ingested from files.
ORDER_SNAPSHOT_TABLE = "order_feed"
CUSTOMER_PII_COLUMNS = (
    "c_first_name",
    "c_last_name",
    "c_email_address",
    "c_birth_year",
    "c_current_addr_sk",
)
ORDER_PII_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_city",
    "customer_state",
)
# Non-null placeholder for an erased raw line, so the record still counts as corrupt.
ERASED_LINE = "[erased]"
REPORT_SCHEMA = "table_name string, column_name string, row_count bigint, erased_values bigint, remaining_values bigint"


class FollowedOrdersError(RuntimeError):
    """Raised when incremental jobs consume the order records that an erasure would rewrite."""


def erase_customers(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Erase PII for each ``customer_sk`` in ``requests`` and return a report with one row per PII column.

    Orders are matched to customers by trimmed, case-insensitive email, even if other customers share
    the address. Tables missing from the catalog are skipped. The customer table is erased last because
    it is the only mapping from keys to emails, so an interrupted erasure can be completed by rerunning it.
    """
    _check_no_downstream_consumers(catalog)
    bronze, silver = catalog.bronze, catalog.silver
    with materialize_briefly(
        _distinct_keys(requests, col("customer_sk"))
    ) as customer_keys:
        customers = CUSTOMER.select(bronze, "email").join(
            customer_keys, expr("customer_sk = _person"), "left_semi"
        )
        with materialize_briefly(
            _distinct_keys(customers, normalize_text("email"))
        ) as emails:
            targets = [
                _ErasureTarget(
                    bronze, ORDER_SNAPSHOT_TABLE, ORDER_PII_COLUMNS, buyer(), emails
                ),
                _ErasureTarget(
                    bronze, BRONZE_ORDERS.name, ORDER_PII_COLUMNS, buyer(), emails
                ),
                _ErasureTarget(
                    silver,
                    SILVER_SALES,
                    CUSTOMER_ATTRIBUTES,
                    col("customer_sk"),
                    customer_keys,
                ),
                _ErasureTarget(
                    silver, SILVER_ORDERS, ORDER_PII_COLUMNS, buyer(), emails
                ),
            ]
            jobs = {
                target.table: target.run
                for target in targets
                if target.table in target.layer
            }
            target_reports = run_concurrently(catalog.spark, jobs).values()
        customer_report = _ErasureTarget(
            bronze,
            CUSTOMER.table,
            CUSTOMER_PII_COLUMNS,
            col(CUSTOMER.source_key),
            customer_keys,
        ).run()
    return create_small_df(
        catalog.spark, chain(customer_report, *target_reports), REPORT_SCHEMA
    )


@dataclass(frozen=True)
class _ErasureTarget:
    """A table whose PII columns (``details``) are nulled on rows whose ``person`` key is in ``requested``."""

    layer: Layer
    table: str
    details: Sequence[str]
    person: Column
    requested: DataFrame

    def run(self) -> list[tuple]:
        _, *counts_before = self._counts()
        rewrite_table(self.layer, self.table, self._erased_rows())
        # Rewrite again to overwrite the pre-erasure version, which is still in the table's other folder.
        rewrite_table(self.layer, self.table, self.layer[self.table])
        row_count, *counts_after = self._counts()
        column_counts = zip(self.details, counts_before, counts_after, strict=True)
        return [
            (self.table, name, row_count, before - after, after)
            for name, before, after in column_counts
        ]

    def _erased_rows(self) -> DataFrame:
        df = self.layer[self.table].withColumn("_person", self.person)
        flagged = look_up(df, self.requested.withColumn("_erase", lit(True)), "_person")
        updates = {name: expr(f"if(_erase, NULL, {name})") for name in self.details}
        if CORRUPT_RECORD in df.columns:
            raw_line = col(CORRUPT_RECORD)
            updates[CORRUPT_RECORD] = when(
                col("_erase") & raw_line.isNotNull(), ERASED_LINE
            ).otherwise(raw_line)
        return flagged.withColumns(updates).drop("_person", "_erase")

    def _counts(self) -> Sequence[int]:
        return (
            self.layer[self.table]
            .agg(expr("count(*)"), *map(count, self.details))
            .first()
        )


def _distinct_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("_person")).dropna().distinct()


def _check_no_downstream_consumers(catalog: Catalog) -> None:
    consumers = {
        job.name
        for job in (
            OrderStore(catalog),
            SESSIONS,
            TAGGED_ORDERS,
            FILE_REPORT,
            LATENESS_REPORT,
        )
    }
    if blocking_jobs := sorted(consumers.intersection(catalog.jobs())):
        raise FollowedOrdersError(
            f"nothing was erased: {', '.join(blocking_jobs)} would keep their own copies or count the rewritten orders twice"
        )
