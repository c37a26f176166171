"""Approximate reports built from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, hll_sketch_agg, hll_union_agg, lit

from tillhouse.operators.sketches import (
    DISTINCT_SKETCH_BITS,
    approximate_quantiles,
    estimate_distinct_count,
)
from tillhouse.sales.totals import SalesAggregator

ALL_CHANNELS = "all"


def daily_customer_sketches(sales: SalesAggregator) -> DataFrame:
    """Return the line count and a mergeable HLL customer sketch per date and channel, for known customers only."""
    return (
        sales.dated()
        .by_customer("sale_date", "channel")
        .groupBy("sale_date", "channel")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("customer_sk", DISTINCT_SKETCH_BITS).alias("customers"),
        )
    )


def unique_customers_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per day, month and year, by channel and overall."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'year', trunc(sale_date, 'year'))
           AS (period_type, period_start)""",
    )
    return (
        periods.withColumn("channel", explode(array("channel", lit(ALL_CHANNELS))))
        .groupBy("period_type", "period_start", "channel")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_distinct_count(hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def amount_quantiles(
    sales: SalesAggregator, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate line amount percentiles per category and channel, with a rank error of at most 0.1%."""
    grain = ["item_category", "channel"]
    quantiles = approximate_quantiles(
        sales.select(*grain), grain, "sale_amount", percentiles
    )
    return quantiles.withColumnsRenamed({"size": "line_count", "value": "amount"})
