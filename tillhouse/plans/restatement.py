"""Restate stored sales and revenue from a new item snapshot without rereading the source fact tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, zeroifnull

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import look_up
from tillhouse.reports.gold import GOLD_REVENUE
from tillhouse.reports.revenue import PUBLISHED_TOTALS, revenue_sort_order
from tillhouse.sales.dimensions import ITEM
from tillhouse.sales.enrich import ITEM_ATTRIBUTES, SILVER_SALES
from tillhouse.sales.totals import SalesAggregator, rollup_aggregates
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

ITEM_COLUMNS = ("item_sk", *ITEM_ATTRIBUTES)
GRAIN = ("item_category", "channel")


def restate_items(catalog: Catalog, snapshot: DataFrame) -> DataFrame:
    """Apply the categories and prices in ``snapshot`` to past sales and report changes by category and channel.

    Lines whose item is missing from the snapshot get null item columns, as in a full rebuild. Silver does not
    retain unmatched keys, so only a rebuild can link a late-arriving item to its earlier sales lines.

    Every step overwrites values rather than applying deltas, and the bronze snapshot is replaced last,
    so an interrupted restatement can be completed by rerunning it with the same snapshot.
    """
    silver, gold = catalog.silver, catalog.gold
    lines = silver[SILVER_SALES]
    revenue_before = materialize(gold[GOLD_REVENUE])
    metric_exprs = {
        "changed": count_if("was_known"),
        "added": count_if(~col("was_known")),
    }
    changes, metrics = materialize_with_metrics(
        find_changed_items(catalog.bronze[ITEM.table], snapshot), **metric_exprs
    )
    log.info(
        "%(changed)d items changed; %(added)d are new, and get earlier lines only by a rebuild",
        metrics,
    )
    changes = changes.filter("was_known").drop("was_known")

    totals = (
        SalesAggregator(lines)
        .by_item("channel")
        .withColumn("old_category", col("item_category"))
    )
    restated_totals = _apply_item_changes(totals.join(changes, "item_sk", "left"))
    category_transitions = materialize(
        restated_totals.groupBy("old_category", *GRAIN).agg(*rollup_aggregates())
    )
    if metrics["changed"]:
        partition_cols = silver.published(SILVER_SALES).partition_by
        silver.write(
            SILVER_SALES,
            _apply_item_changes(look_up(lines, changes, "item_sk")),
            partition_by=partition_cols,
        )
        revenue = (
            category_transitions.groupBy(*GRAIN)
            .agg(*rollup_aggregates())
            .withColumnsRenamed(PUBLISHED_TOTALS)
        )
        gold.write(GOLD_REVENUE, revenue.orderBy(*revenue_sort_order()))
    catalog.bronze.write(ITEM.table, snapshot, replace_schema=True)
    return _build_restatement_report(
        revenue_before, materialize(gold[GOLD_REVENUE]), category_transitions
    )


def find_changed_items(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two item snapshots on the columns stored in silver. ``restated`` is null for deleted items."""

    def to_item_struct(snapshot: DataFrame, name: str) -> DataFrame:
        return ITEM.select({ITEM.table: snapshot}, *ITEM_ATTRIBUTES).select(
            "item_sk", struct(*ITEM_COLUMNS).alias(name)
        )

    joined = to_item_struct(old_snapshot, "stored").join(
        to_item_struct(new_snapshot, "restated"), "item_sk", "full"
    )
    changed = joined.filter("NOT stored <=> restated")
    return changed.selectExpr(
        "item_sk", "restated", "true AS is_changed", "stored IS NOT NULL AS was_known"
    )


def _apply_item_changes(joined: DataFrame) -> DataFrame:
    item_cols = [name for name in ITEM_COLUMNS if name in joined.columns]
    updates = {
        name: expr(f"if(is_changed, restated.{name}, {name})") for name in item_cols
    }
    return joined.withColumns(updates).drop("restated", "is_changed")


def _build_restatement_report(
    before: DataFrame, after: DataFrame, category_transitions: DataFrame
) -> DataFrame:
    recategorized = category_transitions.filter("NOT old_category <=> item_category")
    parts = [
        before.selectExpr(*GRAIN, "total_revenue AS revenue_before"),
        after.selectExpr(*GRAIN, "total_revenue AS revenue_after"),
        recategorized.selectExpr(*GRAIN, "line_count AS lines_in"),
        recategorized.selectExpr(
            "old_category AS item_category", "channel", "line_count AS lines_out"
        ),
    ]
    revenues = (F.max(name).alias(name) for name in ("revenue_before", "revenue_after"))
    line_counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("lines_in", "lines_out")
    )
    return (
        union_by_name(parts, fill_missing=True)
        .groupBy(*GRAIN)
        .agg(*revenues, *line_counts)
    )
