"""Estimate the incremental revenue from promotions using difference-in-differences.

The daily revenue of a promotion's items (the treatment group), whether sold on promotion or not, is
compared with that of items not covered by any promotion at the time (the control group). The
pre-period gives the baseline ratio between the two. Extra sales therefore increase the uplift,
discounts reduce it, and seasonality cancels out.

The items a promotion covers must be inferred from sales. Accepting a single sales line as evidence
would introduce selection bias: every treated item would be guaranteed a sale during the promotion, so
an ineffective promotion would show uplift. A line therefore counts towards a promotion only if another
line shows that its item is covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.money import (
    amount_or_zero,
    from_cents,
    to_cents_sql,
    sum_line_amounts,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.reports.performance import promotion_periods
from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.dimensions import join_date_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96
# The pre-period is as long as the promotion, subject to this minimum.
MIN_PRE_PERIOD_DAYS = 28
# Whether an item is on offer between ``since`` and ``end_date``, given its offer interval for any day in that range.
OVERLAPS_PROMOTION = "(offered_until >= since OR next_offer <= end_date)"


def estimate_promotion_uplift(tables: Tables) -> DataFrame:
    """Return each promotion's booked revenue, its items' revenue during the promotion, and the estimated uplift.

    The estimates are null for a promotion with no valid period or no prior sales history.
    """
    lines = join_date_dimension(get_sales_lines(tables, "promo_sk"), tables)
    periods = promotion_periods(tables)
    booked_sales = lines.groupBy("promo_sk").agg(
        F.expr("count(*) AS line_count"),
        sum_line_amounts("sale_amount").alias("revenue"),
    )
    return (
        periods.select("promo_sk", "promo_name", "promo_cost")
        .join(booked_sales, "promo_sk", "left")
        .join(
            _estimate_effects(_daily_treatment_and_control(lines, periods)),
            "promo_sk",
            "left",
        )
        .withColumns(
            {
                "line_count": zeroifnull("line_count"),
                "revenue": amount_or_zero("revenue"),
            }
        )
        .selectExpr(
            "* EXCEPT (standard_error)",
            f"uplift_revenue - {CONFIDENCE_Z} * standard_error AS uplift_low",
            f"uplift_revenue + {CONFIDENCE_Z} * standard_error AS uplift_high",
            "uplift_revenue - promo_cost AS uplift_after_cost",
        )
    )


def _daily_treatment_and_control(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Return daily treatment (``covered``) and ``control`` revenue before and during each promotion, 0 if no sales."""
    pre_period_days = greatest(
        datediff("end_date", "start_date") + 1, lit(MIN_PRE_PERIOD_DAYS)
    )
    study_periods = periods.filter("start_date <= end_date").select(
        "promo_sk",
        "start_date",
        "end_date",
        date_sub("start_date", pre_period_days).alias("since"),
    )
    lines = lines.filter("sale_date IS NOT NULL").withColumn(
        "cents", F.expr(to_cents_sql("sale_amount"))
    )
    daily_item_revenue = materialize(
        lines.groupBy("item_sk", "sale_date").agg(_sum_column("cents"))
    )
    daily_totals = materialize(
        daily_item_revenue.groupBy("sale_date").agg(F.expr("sum(cents) AS market"))
    )
    first_day, last_day = (
        daily_totals.agg(agg_fn("sale_date")).scalar() for agg_fn in (F.min, F.max)
    )
    study_days = study_periods.withColumn(
        "sale_date", explode(sequence("since", "end_date"))
    )
    calendar = materialize(
        study_days.filter(col("sale_date").between(first_day, last_day))
    )
    offers = materialize(
        lines.join(study_periods, "promo_sk")
        .filter("item_sk IS NOT NULL AND sale_date BETWEEN start_date AND end_date")
        .groupBy("item_sk", *study_periods.columns)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("max(sale_date) AS day"),
            F.expr("sum(cents) AS amount"),
        )
    )
    intervals = materialize(_build_offer_intervals(offers.filter("lines > 1")))

    single_line_offers = offers.filter("lines = 1")
    revenue_components = [
        _promoted_item_revenue(daily_item_revenue, offers, intervals),
        _contaminated_item_revenue(daily_item_revenue, calendar, intervals),
        single_line_offers.selectExpr(
            "promo_sk", "day AS sale_date", "-amount AS covered", "-amount AS promoted"
        ),
    ]
    promoted_revenue = (
        union_by_name(revenue_components)
        .groupBy("promo_sk", "sale_date")
        .agg(_sum_column("covered"), _sum_column("promoted"))
    )
    return (
        calendar.join(promoted_revenue, ["promo_sk", "sale_date"], "left")
        .join(daily_totals, "sale_date", "left")
        .select(
            "promo_sk",
            F.expr("sale_date >= start_date AS is_during"),
            from_cents("zeroifnull(covered)").cast("double").alias("covered"),
            from_cents("(zeroifnull(market) - zeroifnull(promoted))")
            .cast("double")
            .alias("control"),
        )
    )


def _build_offer_intervals(offers: DataFrame) -> DataFrame:
    """Merge each item's overlapping offers and split its timeline at the start of each merged offer.

    An interval runs from ``offered_from`` to the day before ``next_offer``, and its merged offer ends
    on ``offered_until``. A null bound is open-ended, and an item's first interval contains no offer.
    """
    start_window = Window.partitionBy("item_sk").orderBy("start_date", "end_date")
    offer_bounds = offers.select(
        "item_sk",
        "start_date",
        (row_number().over(start_window) == 1).alias("is_first"),
        F.max("end_date").over(start_window).alias("until"),
        lead("start_date").over(start_window).alias("next"),
    )
    bounds_sql = """array_compact(array(
        if(is_first, named_struct('until', date(NULL), 'next', start_date), NULL),
        if(next <= until, NULL, struct(until, next))))"""
    intervals = offer_bounds.selectExpr(
        "item_sk", f"inline({bounds_sql}) AS (offered_until, next_offer)"
    )
    end_window = Window.partitionBy("item_sk").orderBy(asc_nulls_first("offered_until"))
    return intervals.withColumn("offered_from", lag("next_offer").over(end_window))


def _join_offer_intervals(
    df: DataFrame, date_col: str, intervals: DataFrame, how: str
) -> DataFrame:
    """Join each row to its item's interval containing ``date_col``. The intervals grow too large to broadcast."""
    join_condition = f"item_sk = offered_item AND ({date_col} < offered_from OR {date_col} >= next_offer) IS NOT TRUE"
    return df.join(
        intervals.withColumnRenamed("item_sk", "offered_item").hint("merge"),
        F.expr(join_condition),
        how,
    )


def _promoted_item_revenue(
    daily_item_revenue: DataFrame, offers: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the daily revenue, in cents, of each promotion's own items.

    ``promoted`` excludes revenue already counted by ``_contaminated_item_revenue``.
    """
    promotion_items = _join_offer_intervals(
        offers, "start_date", intervals, "left"
    ).selectExpr(
        "item_sk",
        "promo_sk",
        "since",
        "end_date",
        f"{OVERLAPS_PROMOTION} AS is_disturbed",
    )
    return (
        daily_item_revenue.join(promotion_items.hint("merge"), "item_sk")
        .filter("sale_date BETWEEN since AND end_date")
        .groupBy("promo_sk", "sale_date")
        .agg(
            F.expr("sum(cents) AS covered"),
            F.expr("sum(if(is_disturbed, 0, cents)) AS promoted"),
        )
    )


def _contaminated_item_revenue(
    daily_item_revenue: DataFrame, calendar: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the daily revenue, in cents, of items on any offer during a promotion or its pre-period.

    Only the offers nearest to each date determine the overlap, so items with the same nearest offers are
    pre-aggregated before the join to promotions. Offers outside all of that date's study periods are ignored.
    """
    study_bounds = calendar.groupBy("sale_date").agg(
        F.expr("min(since) AS earliest"), F.expr("max(end_date) AS latest")
    )
    nearest_offer_cols = {
        "offered_until": F.expr(
            "if(offered_until >= earliest, least(offered_until, sale_date), NULL)"
        ),
        "next_offer": F.expr(
            "if(offered_until >= sale_date OR next_offer > latest, NULL, next_offer)"
        ),
    }
    return (
        _join_offer_intervals(daily_item_revenue, "sale_date", intervals, "inner")
        .join(broadcast(study_bounds), "sale_date")
        .withColumns(nearest_offer_cols)
        .groupBy("sale_date", *nearest_offer_cols)
        .agg(_sum_column("cents"))
        .join(calendar, "sale_date")
        .filter(OVERLAPS_PROMOTION)
        .selectExpr("promo_sk", "sale_date", "0 AS covered", "cents AS promoted")
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _estimate_effects(daily_revenue: DataFrame) -> DataFrame:
    """Estimate uplift as the revenue not explained by the pre-period treatment-to-control ratio.

    The standard error is derived from the variance of the daily residuals in both periods.
    """
    promo_window = Window.partitionBy("promo_sk")

    def pre_period_sql(expr: str) -> str:
        return f"if(is_during, NULL, {expr})"

    def promo_period_sql(expr: str) -> str:
        return f"if(is_during, {expr}, NULL)"

    # Without pre-period control sales, the baseline falls back to the pre-period daily average.
    control = when(
        F.expr(f"sum({pre_period_sql('control')})").over(promo_window) > 0,
        col("control"),
    ).otherwise(1.0)
    baseline_ratio = F.expr(f"sum({pre_period_sql('covered')})").over(
        promo_window
    ) / F.expr(f"sum({pre_period_sql('control')})").over(promo_window)
    residuals = daily_revenue.withColumn("control", control).withColumn(
        "excess", col("covered") - baseline_ratio * col("control")
    )

    pre_variance = f"var_samp({pre_period_sql('excess')})"
    promo_variance = f"coalesce(var_samp({promo_period_sql('excess')}), {pre_variance})"
    control_ratio = (
        f"sum({promo_period_sql('control')}) / sum({pre_period_sql('control')})"
    )
    uplift_variance = f"count_if(is_during) * {promo_variance} + pow({control_ratio}, 2) * count_if(NOT is_during) * {pre_variance}"
    return residuals.groupBy("promo_sk").agg(
        F.expr(f"sum({promo_period_sql('covered')}) AS item_revenue"),
        F.expr(f"sum({promo_period_sql('covered - excess')}) AS baseline_revenue"),
        F.expr(f"sum({promo_period_sql('excess')}) AS uplift_revenue"),
        F.expr(f"sqrt({uplift_variance}) AS standard_error"),
    )
