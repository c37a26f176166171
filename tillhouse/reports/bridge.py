"""Decompose the year-over-year revenue change into price, volume, and gained or lost item effects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.money import amount_or_zero, from_cents
from tillhouse.sales.totals import SalesAggregator


def price_volume_bridge(sales: SalesAggregator, year: int) -> DataFrame:
    """Return ``year`` and prior-year revenue per category and channel, with five effects that sum to the change.

    For an item sold in both years, the volume effect is its change in units at the prior-year average
    price, and the price effect is the remainder. An item sold in only one year is gained or lost.
    Lines without a known item or a positive quantity have no unit price and go into ``other_effect``.
    """
    sold_before = col("units_before").isNotNull()
    sold_after = col("units_after").isNotNull()
    revenue_change = col("amount_after") - col("amount_before")
    # Use integer division to round half away from zero exactly. Decimal division would round twice.
    cents = "(units_after - units_before) * CAST(amount_before * 100 AS decimal(22,0))"
    volume = from_cents(
        f"((2 * {cents} + if({cents} < 0, -units_before, units_before)) div (2 * units_before))"
    )
    amounts = {
        f"revenue_{year - 1}": col("amount_before"),
        f"revenue_{year}": col("amount_after"),
        "volume_effect": volume,
        "price_effect": revenue_change - volume,
        "gained_item_effect": when(~sold_before & sold_after, revenue_change),
        "lost_item_effect": when(sold_before & ~sold_after, revenue_change),
        "other_effect": when(~sold_before & ~sold_after, revenue_change),
    }
    grouped = _item_totals_by_year(sales, year).groupBy("item_category", "channel")
    return grouped.agg(
        *(amount_or_zero(F.sum(amount)).alias(name) for name, amount in amounts.items())
    )


def _item_totals_by_year(sales: SalesAggregator, year: int) -> DataFrame:
    """Sum units and amounts per item and channel. Unpriced lines roll up to category and channel, with null units."""
    sales = sales.where_date(F.year("sale_date").isin(year - 1, year))
    flagged_sales = replace(
        sales, lines=sales.lines.withColumn("has_units", expr("(quantity > 0) IS TRUE"))
    )
    totals = flagged_sales.by_item("channel", "sale_year", "has_units")
    agg_exprs = []
    for suffix, sale_year in (("before", year - 1), ("after", year)):
        in_year = f"sale_year = {sale_year}"
        agg_exprs.append(
            expr(
                f"sum(units) FILTER (WHERE {in_year} AND priced_item IS NOT NULL) AS units_{suffix}"
            )
        )
        agg_exprs.append(
            amount_or_zero(expr(f"sum(revenue) FILTER (WHERE {in_year})")).alias(
                f"amount_{suffix}"
            )
        )
    with_priced_item = totals.withColumn(
        "priced_item", when(col("has_units"), col("item_sk"))
    )
    return with_priced_item.groupBy("item_category", "channel", "priced_item").agg(
        *agg_exprs
    )
