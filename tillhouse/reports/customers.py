"""Customer reports. All of them exclude sales lines without a known customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, months_between

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, ratio, total
from tillhouse.operators.ranking import with_row_number
from tillhouse.sales.channels import CHANNELS
from tillhouse.sales.totals import SalesAggregator


def channel_overlap(sales: SalesAggregator) -> DataFrame:
    """Return customer counts and revenue for each combination of channels that customers buy in."""
    channel_flags = {
        f"uses_{channel.name}": bool_or(col("channel") == channel.name)
        for channel in CHANNELS
    }
    customers = sales.by_customer(
        also=[flag.alias(name) for name, flag in channel_flags.items()]
    )
    combinations = customers.groupBy(*channel_flags).agg(
        expr("count(*) AS customers"),
        F.sum("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
    )
    return combinations.withColumn(
        "revenue_per_customer", ratio("revenue", "customers")
    )


def cohort_retention(sales: SalesAggregator) -> DataFrame:
    """Return monthly active customers, revenue and retention, with cohorts defined by first purchase month."""
    first_month = F.min("sale_month").over(Window.partitionBy("customer_sk"))
    cohorts = (
        sales.dated()
        .by_customer("sale_month")
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            months_between("sale_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(expr("count(*) AS active_customers"), total("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def revenue_concentration(sales: SalesAggregator) -> DataFrame:
    """Rank all customers by revenue, with the cumulative revenue and revenue share at each rank."""
    customers = sales.by_customer().select("customer_sk", "revenue")
    return with_row_number(
        customers, [desc("revenue"), "customer_sk"], "revenue_rank", running=["revenue"]
    ).select(
        "customer_sk",
        "revenue",
        "revenue_rank",
        col("running_revenue").cast(TOTAL_AMOUNT_TYPE),
        ratio("running_revenue", "total_revenue").alias("running_share"),
    )
