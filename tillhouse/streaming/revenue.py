"""Incrementally aggregate revenue per category and channel from streams of sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_by_name
from tillhouse.reports.revenue import PUBLISHED_TOTALS
from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.totals import SalesAggregator, rollup_aggregates
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.loads import Load, TargetTable
from tillhouse.sources.tables import Tables
from tillhouse.streaming.runner import start_incremental_loads

LIVE_REVENUE = TargetTable("gold", "revenue_by_category_channel_current")


def start_revenue_stream(
    catalog: Catalog,
    sales_streams: Tables,
    dimensions: Tables,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch from the three sales tables into the stored totals.

    The item dimension is joined within each batch, after pre-aggregating by item. Joining the stream
    directly would cause skew by sending all lines of a best-selling item to one task.
    """
    group_keys = ("item_category", "channel")
    internal_names = {published: name for name, published in PUBLISHED_TOTALS.items()}

    def merge_batch(load: Load, lines: DataFrame) -> None:
        deltas = (
            SalesAggregator(lines, dimensions)
            .totals(*group_keys)
            .withColumnsRenamed(PUBLISHED_TOTALS)
        )
        combined = union_by_name(
            [load.stored(LIVE_REVENUE, like=deltas), deltas]
        ).withColumnsRenamed(internal_names)
        load.replace(
            LIVE_REVENUE,
            combined.groupBy(*group_keys)
            .agg(*rollup_aggregates())
            .withColumnsRenamed(PUBLISHED_TOTALS),
        )

    return start_incremental_loads(
        catalog, LIVE_REVENUE.name, get_sales_lines(sales_streams), merge_batch, every
    )
