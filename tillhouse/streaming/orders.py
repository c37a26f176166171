"""Tables maintained incrementally from the order stream.

An earlier version of an order may arrive arbitrarily late and must then replace the published one.
A watermark would drop it, and Spark's streaming deduplication keeps the first record to arrive. Instead,
one job merges every batch into the catalog's ``OrderStore``, and the aggregates consume its change feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_utc_date, truncate_to_utc_hour
from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, total
from tillhouse.identity.accounts import build_email_lookup
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up
from tillhouse.orders.book import OrderStore, is_oversized
from tillhouse.orders.feed import buyer, order_amount, order_time
from tillhouse.rfm.scoring import merge_totals_aggs, with_recency, with_rfm_scores
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import LOAD_NO, Load, LoadLog, TargetTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables
from tillhouse.streaming.runner import start_incremental_loads

HOURLY_REVENUE = TargetTable("gold", "hourly_order_revenue")
BUYER_SEGMENTS = TargetTable(
    "gold",
    "buyer_rfm_segments",
    key=("buyer",),
    partition_by=(LOAD_NO,),
    looked_up_by=("buyer",),
)
TAGGED_ORDERS = TargetTable("silver", "web_orders_tagged", partition_by=(LOAD_NO,))

BUYER_TOTALS = ("buyer", "last_order_date", "frequency", "monetary")
SIGNED_AMOUNT = f"CAST(sign * sale_amount AS {TOTAL_AMOUNT_TYPE})"

# Syncs one downstream table with the order store, however many loads behind it is.
OrderConsumer = Callable[[OrderStore], object]


def start_order_merge_stream(
    catalog: Catalog,
    records: DataFrame,
    every: str | None = None,
    followers: Sequence[OrderConsumer] = (),
) -> StreamingQuery:
    """Merge the stream into the catalog's ``OrderStore``. Consumers in ``followers`` run at startup and after each batch."""
    store = OrderStore(catalog)

    def run_consumers() -> None:
        for consumer in followers if store.log.count() else ():
            consumer(store)

    run_consumers()
    return start_incremental_loads(
        catalog, store.name, records, store.stage, every, afterwards=run_consumers
    )


def update_hourly_revenue(book: OrderStore) -> None:
    """Update order count, units and revenue per UTC hour and category. Superseded orders are retracted."""

    def apply_changes(load: Load, orders: DataFrame, is_full_refresh: bool) -> None:
        deltas = orders.select(
            truncate_to_utc_hour(order_time()).alias("hour_start"),
            "item_category",
            expr("bigint(sign) AS order_count"),
            expr("sign * quantity AS units"),
            expr(f"{SIGNED_AMOUNT} AS revenue"),
        )
        combined = (
            deltas
            if is_full_refresh
            else union_by_name([load.stored(HOURLY_REVENUE, like=deltas), deltas])
        )
        hourly_totals = combined.groupBy("hour_start", "item_category").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
        load.replace(
            HOURLY_REVENUE,
            hourly_totals.filter("hour_start IS NOT NULL AND order_count > 0"),
        )

    _consume_order_changes(
        book, LoadLog(book.catalog, HOURLY_REVENUE.name), apply_changes
    )


def update_buyer_segments(book: OrderStore, as_of: date | None = None) -> None:
    """Update each buyer's running totals, RFM scores and segment as of the given date (default: today).

    Only buyers whose orders changed are written, plus those whose recency score changed on a new date.
    """
    log = LoadLog(book.catalog, BUYER_SEGMENTS.name)
    as_of_date = as_of or book.catalog.spark.sql("SELECT current_date()").first()[0]

    def score_buyers(totals: DataFrame) -> DataFrame:
        return with_rfm_scores(
            with_recency(totals, as_of_date, "last_order_date")
        ).drop("recency_days")

    def apply_changes(load: Load, orders: DataFrame, is_full_refresh: bool) -> None:
        deltas = load.keep(_compute_buyer_deltas(orders))
        totals = deltas.select(*BUYER_TOTALS)
        schema_template = load.as_stored(BUYER_SEGMENTS, score_buyers(totals))
        stale_rows = load.stored(BUYER_SEGMENTS, like=schema_template)
        if not is_full_refresh:
            affected = deltas.select("buyer")
            if not log.latest().endswith(str(as_of_date)):
                rescored = score_buyers(
                    stale_rows.withColumnRenamed("recency_score", "old_score")
                )
                affected = load.keep(
                    union_by_name(
                        [
                            affected,
                            rescored.filter("recency_score != old_score").select(
                                "buyer"
                            ),
                        ]
                    )
                )
            stale_rows = load.keep(
                load.matching(BUYER_SEGMENTS, affected, like=schema_template)
            )
            totals = _apply_buyer_deltas(
                load, book, union_by_name([stale_rows, deltas], fill_missing=True)
            )
        load.append(BUYER_SEGMENTS, score_buyers(totals), deleting=stale_rows)

    _consume_order_changes(book, log, apply_changes, setting=str(as_of_date))


def _consume_order_changes(
    book: OrderStore,
    log: LoadLog,
    handler: Callable[[Load, DataFrame, bool], None],
    setting: str = "",
) -> None:
    """Call ``handler`` with the orders added or removed since the consumer's latest load, marked by ``sign``.

    On the first run and after a compaction, all orders are passed and the full-refresh flag is set. Oversized
    orders are excluded. The consumer's load ID records its offset in the order store.
    """
    last_load_id = log.latest()
    load_count = book.log.count()
    compaction_count = book.compactions()
    offset_suffix = f"_{load_count}_{compaction_count}_{setting}"
    if last_load_id.endswith(offset_suffix):
        return
    is_full_refresh = (
        not last_load_id or int(last_load_id.split("_")[2]) != compaction_count
    )
    orders = (
        book.orders().withColumn("sign", lit(1))
        if is_full_refresh
        else book.changes_after(int(last_load_id.split("_")[1]))
    )
    log.apply(
        f"{log.count() + 1}{offset_suffix}",
        lambda load: handler(load, orders.filter(~is_oversized()), is_full_refresh),
    )


def _compute_buyer_deltas(orders: DataFrame) -> DataFrame:
    """Aggregate signed orders into per-buyer deltas. ``lost`` is the latest date among the retracted orders."""
    deltas = orders.groupBy(buyer().alias("buyer")).agg(
        to_utc_date(F.max(when(col("sign") > 0, order_time()))).alias(
            "last_order_date"
        ),
        F.sum("sign").alias("frequency"),
        total(expr(SIGNED_AMOUNT)).alias("monetary"),
        to_utc_date(F.max(when(col("sign") < 0, order_time()))).alias("lost"),
    )
    return deltas.filter("buyer IS NOT NULL")


def _apply_buyer_deltas(
    load: Load, book: OrderStore, totals_and_deltas: DataFrame
) -> DataFrame:
    """Merge deltas into the stored totals. Recompute ``last_order_date`` if an order on that date was retracted."""
    merged = totals_and_deltas.groupBy("buyer").agg(
        *merge_totals_aggs("last_order_date"), F.max("lost").alias("lost")
    )
    needs_recompute = expr("(lost >= last_order_date) IS TRUE")
    totals = load.keep(
        merged.filter("frequency > 0").withColumn("is_unsure", needs_recompute)
    )
    to_recompute = totals.filter("is_unsure").drop("last_order_date")
    if not to_recompute.isEmpty():
        orders = (
            book.orders()
            .filter(~is_oversized())
            .select(buyer().alias("buyer"), "order_ts")
        )
        buyer_orders = look_up(
            orders, load.keep(to_recompute.select("buyer")), "buyer", "left_semi"
        )
        last_order_dates = buyer_orders.groupBy("buyer").agg(
            to_utc_date(F.max(order_time())).alias("last_order_date")
        )
        totals = union_by_name(
            [
                totals.filter("NOT is_unsure"),
                to_recompute.join(last_order_dates, "buyer", "left"),
            ]
        )
    return totals.select(*BUYER_TOTALS)


def start_order_enrichment_stream(
    catalog: Catalog,
    records: DataFrame,
    tables: Tables,
    segments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append every record enriched with its buyer's account and segment, using a snapshot taken at startup.

    The static side of the join is materialized once rather than per batch. Hot and null buyer keys
    are salted across all tasks to avoid skew.
    """
    segments = segments.select("customer_sk", "segment")
    accounts = (
        build_email_lookup(tables)
        .join(segments, "customer_sk", "left")
        .withColumnRenamed("email", "buyer")
    )
    accounts = materialize(accounts.select("buyer", "customer_sk", "segment"))

    def enrich_batch(load: Load, batch: DataFrame) -> None:
        orders = batch.select(
            "order_id",
            "order_ts",
            buyer().alias("buyer"),
            order_amount().alias("sale_amount"),
        )
        enriched = look_up(orders, accounts, "buyer").select(
            "order_id", "order_ts", *accounts.columns, "sale_amount"
        )
        load.append(TAGGED_ORDERS, enriched)

    return start_incremental_loads(
        catalog, TAGGED_ORDERS.name, records, enrich_batch, every
    )
