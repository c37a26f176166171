"""Shipping lead times for catalog and web orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tillhouse.sales.channels import CATALOG, WEB, get_sales_lines
from tillhouse.sales.dimensions import join_date_dimension
from tillhouse.sources.tables import Tables


def lead_times(tables: Tables) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to ship by channel and sale month.

    ``timed_lines`` counts lines where both dates are known and the ship date is on or after the sale
    date. Percentiles are exact and store one count per distinct lead time, so their memory use is
    bounded by the calendar's date range.
    """
    lines = get_sales_lines(tables, "ship_date_sk", channels=[CATALOG, WEB])
    with_dates_df = join_date_dimension(
        join_date_dimension(lines, tables), tables, "ship_date_sk", "ship_date"
    )
    lead_time_counts = with_dates_df.groupBy(
        "channel",
        trunc("sale_date", "month").alias("sale_month"),
        expr(
            "if(ship_date >= sale_date, datediff(ship_date, sale_date), NULL) AS days"
        ),
    ).agg(expr("count(*) AS lines"))
    timed_lines_sql = "sum(if(days IS NULL, 0, lines))"
    return lead_time_counts.groupBy("channel", "sale_month").agg(
        expr("sum(lines) AS line_count"),
        expr(f"{timed_lines_sql} AS timed_lines"),
        expr(f"try_divide(sum(days * lines), {timed_lines_sql}) AS mean_days"),
        expr("percentile(days, 0.5, lines) AS median_days"),
        expr("percentile(days, 0.9, lines) AS p90_days"),
    )
