"""Store and promotion performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.money import amount_or_zero, sum_line_amounts, ratio, total
from tillhouse.operators.joins import join_null_safe
from tillhouse.sales.channels import STORE, get_sales_lines
from tillhouse.sales.dimensions import (
    CUSTOMER,
    PROMOTION,
    STORE_DIM,
    join_date_dimension,
)
from tillhouse.sources.tables import Tables


def store_metrics(tables: Tables) -> DataFrame:
    """Return revenue, profit, distinct tickets and customers, and revenue per unit of floor space by store and year.

    Lines are pre-aggregated per customer before joining the customer dimension. Tickets are counted separately.
    """
    lines = get_sales_lines(
        tables, "store_sk", "order_number", "net_profit", channels=[STORE]
    )
    enriched = join_date_dimension(STORE_DIM.attach(lines, tables), tables).withColumn(
        "sale_year", year("sale_date")
    )
    grain = ["store_sk", "sale_year"]
    customer_totals = enriched.groupBy(*grain, "customer_sk").agg(
        sum_line_amounts("sale_amount").alias("revenue"),
        sum_line_amounts("net_profit").alias("profit"),
    )
    totals = (
        CUSTOMER.attach_to_totals(customer_totals, tables)
        .groupBy(*grain)
        .agg(
            *(total(name).alias(name) for name in ("revenue", "profit")),
            count("customer_sk").alias("customers"),
        )
    )
    tickets = enriched.groupBy(*grain).agg(
        count_distinct("order_number").alias("tickets")
    )
    with_store = STORE_DIM.attach_to_totals(
        join_null_safe(totals, tickets, grain), tables, "store_name", "floor_space"
    )
    yearly_totals = with_store.select(
        *grain, "store_name", "floor_space", "revenue", "profit", "tickets", "customers"
    )
    revenue_per_area = when(col("floor_space") > 0, ratio("revenue", "floor_space"))
    return yearly_totals.withColumn("revenue_per_area", revenue_per_area).drop(
        "floor_space"
    )


def promotion_periods(tables: Tables) -> DataFrame:
    """Return every promotion with its name, cost, ``start_date`` and ``end_date``."""
    with_start = join_date_dimension(
        PROMOTION.select(tables, *PROMOTION.attributes),
        tables,
        "start_date_sk",
        "start_date",
    )
    return join_date_dimension(with_start, tables, "end_date_sk", "end_date")


def promotion_metrics(tables: Tables) -> DataFrame:
    """Return each promotion's sales totals and count of lines sold outside its period. Includes unused promotions."""
    lines = get_sales_lines(tables, "promo_sk", "net_profit").filter(
        "promo_sk IS NOT NULL"
    )
    daily_totals = lines.groupBy("promo_sk", "date_sk").agg(
        expr("count(*) AS line_count"),
        sum_line_amounts("sale_amount").alias("revenue"),
        sum_line_amounts("net_profit").alias("profit"),
    )
    outside_period = expr(
        "sum(line_count) FILTER (WHERE sale_date < start_date OR sale_date > end_date)"
    )
    promo_totals = (
        promotion_periods(tables)
        .join(join_date_dimension(daily_totals, tables), "promo_sk", "left")
        .groupBy("promo_sk", "promo_name", "promo_cost")
        .agg(
            zeroifnull(F.sum("line_count")).alias("line_count"),
            amount_or_zero(F.sum("revenue")).alias("revenue"),
            amount_or_zero(F.sum("profit")).alias("profit"),
            zeroifnull(outside_period).alias("lines_outside_period"),
        )
    )
    return promo_totals.withColumn(
        "revenue_per_cost", when(col("promo_cost") > 0, ratio("revenue", "promo_cost"))
    )
