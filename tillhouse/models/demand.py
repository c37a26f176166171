"""Forecast daily revenue for every category and channel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit, sequence

from tillhouse.functions.money import amount_or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.scratch import materialize

SERIES_KEY = ["item_category", "channel"]
# Exactly 52 weeks, so that dates one period apart fall on the same weekday.
SEASONAL_PERIOD_DAYS = 364
# Number of sales lines at which a category's seasonal index gets the same weight as the overall index.
SEASON_PRIOR_LINES = 200


def forecast_revenue(
    sales: SalesAggregator, cutoff: date, horizon_days: int = 31
) -> DataFrame:
    """Return ``forecast_revenue`` and ``actual_revenue`` per series and day after the cutoff.

    The forecast is the series' mean daily revenue over the past year, times a weekday factor, times a
    seasonal index (daily revenue in the same weeks last year, relative to the year before them). A single
    series is too noisy to estimate the last two, so they are pooled by channel and by category respectively.
    """
    if not 1 <= horizon_days <= SEASONAL_PERIOD_DAYS:
        raise ValueError(
            f"the horizon must be 1 to {SEASONAL_PERIOD_DAYS} days, not {horizon_days}"
        )
    horizon_end = cutoff + timedelta(horizon_days)
    daily_sales = materialize(
        sales.dated(until=horizon_end).totals(*SERIES_KEY, "sale_date")
    )
    forecast_days = _decompose_series(
        daily_sales.filter(col("sale_date") <= cutoff), cutoff, horizon_days
    ).withColumn(
        "sale_date", explode(sequence(lit(cutoff + timedelta(1)), lit(horizon_end)))
    )
    return join_null_safe(
        forecast_days, daily_sales, [*SERIES_KEY, "sale_date"], "left"
    ).select(
        *SERIES_KEY,
        "sale_date",
        expr(
            "greatest(level * season * weekday_factors[weekday(sale_date)], 0D) AS forecast_revenue"
        ),
        amount_or_zero("revenue").alias("actual_revenue"),
    )


def _decompose_series(history: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Estimate each series' ``level``, ``season`` and seven ``weekday_factors``. Windows run on one row per series."""
    past_year = f"age < {SEASONAL_PERIOD_DAYS}"
    year_before = (
        f"age BETWEEN {SEASONAL_PERIOD_DAYS} AND {2 * SEASONAL_PERIOD_DAYS - 1}"
    )
    same_weeks = f"age BETWEEN {SEASONAL_PERIOD_DAYS - horizon_days} AND {SEASONAL_PERIOD_DAYS - 1}"

    def sum_revenue(condition: str, alias: str) -> Column:
        return expr(f"double(coalesce(sum(if({condition}, revenue, 0)), 0)) AS {alias}")

    series_totals = (
        history.withColumn("age", datediff(lit(cutoff), "sale_date"))
        .groupBy(*SERIES_KEY)
        .agg(
            expr("max(age) + 1 AS days_known"),
            sum_revenue(past_year, "past_year"),
            sum_revenue(year_before, "year_before"),
            sum_revenue(same_weeks, "same_weeks"),
            expr(f"sum(if({same_weeks}, line_count, 0)) AS same_weeks_lines"),
            *(
                sum_revenue(
                    f"{past_year} AND weekday(sale_date) = {day}", f"weekday_{day}"
                )
                for day in range(7)
            ),
        )
        .withColumn("days_known", expr("max(days_known) OVER ()"))
    )

    def seasonal_index_sql(window: str) -> str:
        baseline = f"try_divide(sum(year_before) OVER {window}, least(days_known - {SEASONAL_PERIOD_DAYS}, {SEASONAL_PERIOD_DAYS}))"
        return f"try_divide(sum(same_weeks) OVER {window} / {horizon_days}, {baseline})"

    channel_window = "(PARTITION BY channel)"
    category_window = "(PARTITION BY item_category)"
    weekday_factors = (
        f"coalesce(try_divide(7 * sum(weekday_{day}) OVER {channel_window}, sum(past_year) OVER {channel_window}), 1)"
        for day in range(7)
    )
    pooled = series_totals.selectExpr(
        *SERIES_KEY,
        f"past_year / least(days_known, {SEASONAL_PERIOD_DAYS}) AS level",
        f"array({', '.join(weekday_factors)}) AS weekday_factors",
        f"coalesce({seasonal_index_sql('()')}, 1) AS shop_season",
        f"{seasonal_index_sql(category_window)} AS category_season",
        f"sum(same_weeks_lines) OVER {category_window} AS evidence",
    )
    smoothed_season = f"""coalesce(
        (evidence * category_season + {SEASON_PRIOR_LINES} * shop_season) / (evidence + {SEASON_PRIOR_LINES}),
        shop_season)"""
    return pooled.selectExpr(
        *SERIES_KEY, "level", "weekday_factors", f"{smoothed_season} AS season"
    )
