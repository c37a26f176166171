"""RFM segment analysis: size, spend and customer migration between segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when, zeroifnull

from tillhouse.functions.money import amount_or_zero, ratio, total
from tillhouse.operators.quantiles import Histogram
from tillhouse.rfm.scoring import (
    SCORES,
    customer_metrics,
    segment_from_scores,
    with_recency,
    with_rfm_scores,
)
from tillhouse.sales.totals import SalesAggregator

NO_SEGMENT = "none"


def score_combinations(spark: SparkSession) -> DataFrame:
    """Generate all 125 RFM score combinations with their segments."""
    score_exprs = (
        f"int(id div {5**exponent} % 5 + 1) AS {score}"
        for exponent, score in zip((2, 1, 0), SCORES)
    )
    return (
        spark.range(125, numPartitions=1)
        .selectExpr(*score_exprs)
        .withColumn("segment", segment_from_scores())
    )


def score_grid(sales: SalesAggregator, as_of: date | None = None) -> DataFrame:
    """Return the customer count and revenue for every score combination, including those with no customers."""
    scored_df = with_rfm_scores(customer_metrics(sales, as_of))
    totals = scored_df.groupBy(*SCORES).agg(
        expr("count(*) AS customers"), total("monetary").alias("revenue")
    )
    grid_df = score_combinations(scored_df.sparkSession).join(
        totals, list(SCORES), "left"
    )
    return grid_df.withColumns(
        {"customers": zeroifnull("customers"), "revenue": amount_or_zero("revenue")}
    )


def segment_summary(sales: SalesAggregator, as_of: date | None = None) -> DataFrame:
    """Summarize each segment's size, customer and revenue shares, mean recency and frequency, and median spend."""
    spend_histogram = Histogram.of(
        with_rfm_scores(customer_metrics(sales, as_of)),
        ["segment"],
        "monetary",
        F.sum("recency_days").alias("recency_days"),
        count("recency_days").alias("dated_customers"),
        F.sum("frequency").alias("frequency"),
    )
    segment_stats = spend_histogram.counts.groupBy("segment").agg(
        F.sum("occurrences").alias("customers"),
        total(expr("value * occurrences")).alias("revenue"),
        ratio(F.sum("recency_days"), F.sum("dated_customers")).alias(
            "mean_recency_days"
        ),
        ratio(F.sum("frequency"), F.sum("occurrences")).alias("mean_frequency"),
    )
    all_segments_window = Window.partitionBy()
    return segment_stats.join(
        spend_histogram.median("median_monetary"), "segment"
    ).select(
        "segment",
        "customers",
        "revenue",
        ratio("customers", F.sum("customers").over(all_segments_window)).alias(
            "customer_share"
        ),
        ratio("revenue", F.sum("revenue").over(all_segments_window)).alias(
            "revenue_share"
        ),
        "mean_recency_days",
        "mean_frequency",
        "median_monetary",
    )


def category_mix(sales: SalesAggregator, as_of: date | None = None) -> DataFrame:
    """Compute each category's revenue share within each segment and across all known customers.

    Segments are derived from the same per-category totals, which avoids a second scan and a join back
    to the sales lines. Window partitions stay small because rows are pre-aggregated by category or segment.
    """
    customer_window = Window.partitionBy("customer_sk")
    customer_category_df = sales.by_customer("item_category").withColumns(
        {
            "last_sale_date": F.max("last_sale_date").over(customer_window),
            "frequency": F.sum("line_count").over(customer_window),
            "monetary": F.sum("revenue").over(customer_window),
        }
    )
    segment_category_df = (
        with_rfm_scores(with_recency(customer_category_df, as_of))
        .groupBy("segment", "item_category")
        .agg(total("revenue").alias("revenue"), expr("count(*) AS customers"))
    )

    def sum_revenue_over(*partition_cols: str) -> Column:
        return F.sum("revenue").over(Window.partitionBy(*partition_cols))

    return segment_category_df.withColumns(
        {
            "segment_share": ratio("revenue", sum_revenue_over("segment")),
            "overall_share": ratio(
                sum_revenue_over("item_category"), sum_revenue_over()
            ),
        }
    )


def segment_migration(
    sales: SalesAggregator, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per segment transition and sum their ``revenue`` after ``start_date``.

    Each of the two segmentations uses only sales lines dated on or before its own as-of date.
    """
    sold_by_start = col("sale_date") <= start_date
    start_totals = struct(
        F.max(when(sold_by_start, col("sale_date"))).alias("last_sale_date"),
        count_if(sold_by_start).alias("frequency"),
        amount_or_zero(F.sum(when(sold_by_start, col("sale_amount")))).alias(
            "monetary"
        ),
    )
    customers = (
        sales.dated(until=end_date)
        .by_customer(also=[start_totals.alias("until_start")])
        .withColumnsRenamed({"line_count": "frequency", "revenue": "monetary"})
    )
    start_snapshot_df = with_rfm_scores(with_recency(customers, end_date)).selectExpr(
        "segment AS to_segment",
        "monetary - until_start.monetary AS revenue",
        "until_start.*",
    )
    transitions = (
        with_rfm_scores(with_recency(start_snapshot_df, start_date))
        .groupBy(
            expr(f"if(frequency = 0, '{NO_SEGMENT}', segment) AS from_segment"),
            "to_segment",
        )
        .agg(expr("count(*) AS customers"), total("revenue").alias("revenue"))
    )
    share = ratio(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "customers",
        share.alias("share_of_origin"),
        "revenue",
    )
