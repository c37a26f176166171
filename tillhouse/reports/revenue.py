"""Revenue by category, channel, region and period."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
)

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    amount_or_zero,
    from_cents,
    ratio,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.orders.feed import order_time
from tillhouse.sales.channels import WEB, get_sales_lines
from tillhouse.sales.dimensions import ADDRESS, ITEM, find_dimension_hot_keys
from tillhouse.sales.totals import SalesAggregator, rollup_aggregates, line_aggregates
from tillhouse.sources.tables import Tables

# Output column names for the published revenue tables. Transactions count sales lines, not orders.
PUBLISHED_TOTALS = {
    "revenue": "total_revenue",
    "units": "total_units",
    "line_count": "num_transactions",
}
# Target sales lines per cube task, partitioned by customer. Each line adds at most eight cube cells.
CUBE_LINES_PER_TASK = 250_000


def by_category_channel(sales: SalesAggregator) -> DataFrame:
    """Aggregate revenue, units and line count by item category and channel, highest revenue first."""
    return (
        sales.totals("item_category", "channel")
        .withColumnsRenamed(PUBLISHED_TOTALS)
        .orderBy(*revenue_sort_order())
    )


def revenue_sort_order() -> list[Column]:
    """Return the deterministic sort order used by ``by_category_channel``."""
    return [desc("total_revenue"), asc("item_category"), asc("channel")]


def by_region(tables: Tables) -> DataFrame:
    """Break down the ``by_category_channel`` totals by the state of each line's sale or billing address."""
    lines = get_sales_lines(tables, "address_sk")
    hot_keys = find_dimension_hot_keys(lines, ITEM, ADDRESS)
    with_category_df = ITEM.attach(lines, tables, "item_category", hot_keys=hot_keys)
    with_region_df = ADDRESS.attach(
        with_category_df, tables, "region", hot_keys=hot_keys
    )
    totals = with_region_df.groupBy("region", "item_category", "channel").agg(
        *line_aggregates()
    )
    return totals.withColumnsRenamed(PUBLISHED_TOTALS)


def cube(sales: SalesAggregator) -> DataFrame:
    """Compute totals and exact distinct customer counts for every grouping set of year, category and channel.

    The ``all_*`` flags distinguish subtotals from actual nulls. Spark's built-in cube would shuffle
    every row eight times to count distinct customers. Instead, totals are partitioned by customer,
    then expanded and re-aggregated in integer cents within each partition, so only aggregated cells
    are shuffled afterwards. Spark would size these partitions before the expansion, so the partition
    count is derived from the line count.
    """
    num_partitions = max(
        get_shuffle_partitions(sales.lines),
        sales.lines.count() // CUBE_LINES_PER_TASK + 1,
    )
    dimensions = {
        "all_years": "sale_year",
        "all_categories": "item_category",
        "all_channels": "channel",
    }
    group_cols = [*dimensions, *dimensions.values()]
    grouping_sets = [
        struct(
            *(
                lit(is_subtotal).alias(flag)
                for flag, is_subtotal in zip(dimensions, flag_values)
            )
        )
        for flag_values in product([False, True], repeat=len(dimensions))
    ]
    sum_exprs = [F.sum(name).alias(name) for name in PUBLISHED_TOTALS]
    customer_cube_df = (
        sales.by_customer_key(*dimensions.values(), partitions=num_partitions)
        .withColumn("revenue", expr("bigint(revenue * 100)"))
        .select("*", inline(array(*grouping_sets)))
        .withColumns(
            {
                dimension: when(~col(flag), col(dimension))
                for flag, dimension in dimensions.items()
            }
        )
        .groupBy("customer_sk", "is_known", *group_cols)
        .agg(*sum_exprs)
    )
    cube_df = customer_cube_df.groupBy(*group_cols).agg(
        *sum_exprs, count_if("is_known").alias("unique_customers")
    )
    return cube_df.withColumn("revenue", from_cents("revenue")).withColumnsRenamed(
        PUBLISHED_TOTALS
    )


def monthly_growth(sales: SalesAggregator) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth by category and channel."""
    monthly_df = sales.dated().totals("sale_month", "item_category", "channel")
    month_index = expr("year(sale_month) * 12 + month(sale_month)")
    month_window = Window.partitionBy("item_category", "channel").orderBy(month_index)
    ytd_window = Window.partitionBy(
        "item_category", "channel", year("sale_month")
    ).orderBy("sale_month")
    comparison_df = monthly_df.select(
        "sale_month",
        "item_category",
        "channel",
        "revenue",
        F.sum("revenue").over(ytd_window).cast(TOTAL_AMOUNT_TYPE).alias("revenue_ytd"),
        F.max("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("revenue_last_year"),
    )
    return comparison_df.withColumn(
        "yoy_growth", ratio(expr("revenue - revenue_last_year"), "revenue_last_year")
    )


def daily_with_feed(sales: SalesAggregator, clean_orders: DataFrame) -> DataFrame:
    """Aggregate daily totals by category and channel, counting each feed order as an extra web sales line."""
    grain = ("sale_date", "item_category", "channel")
    orders = clean_orders.select(
        to_utc_date(order_time()).alias("sale_date"),
        "item_category",
        lit(WEB.name).alias("channel"),
        col("sale_amount").cast(TOTAL_AMOUNT_TYPE).alias("revenue"),
        col("quantity").alias("units"),
        lit(1).alias("line_count"),
    ).withColumn("feed_revenue", col("revenue"))
    return (
        union_by_name([sales.totals(*grain), orders], fill_missing=True)
        .groupBy(*grain)
        .agg(
            *rollup_aggregates(),
            amount_or_zero(F.sum("feed_revenue")).alias("feed_revenue"),
        )
        .withColumnsRenamed(PUBLISHED_TOTALS)
    )
