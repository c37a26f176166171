"""Predict each customer's churn and spend over the coming months.

To avoid leaking data from after the cutoff, the training set is shifted back by one horizon: features
are computed as of that earlier date, and labels come from the activity between it and the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, exp, expr, greatest, least, lit

from tillhouse.functions.dates import shift_months
from tillhouse.functions.money import amount_or_zero
from tillhouse.models.linear import (
    fit_weights,
    linear_predictor,
    load_weights,
    save_weights,
)
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Layer
from tillhouse.sources.scratch import materialize

CHURN_MODEL = "churn_model"
SPEND_MODEL = "spend_model"

# Log transforms keep outliers such as house accounts from dominating the fit. A visit is a day with a purchase.
FEATURES = {
    "log_days_silent": "log1p(days_silent)",
    "log_days_known": "log1p(days_known)",
    "log_visits": "ln(visits)",
    "log_visits_this_quarter": "ln(0.01 + visits_this_quarter)",
    "log_visits_this_year": "ln(0.01 + visits_this_year)",
    "log_visits_missed": "log1p(days_silent * visits / (days_known - days_silent + 90))",
}
EXPECTED_VISIT_SPEND = "usual_visit_spend"
# Pseudo-count of visits that smooths a customer's spend per visit towards the mean across customers.
PRIOR_VISITS = 2


@dataclass(frozen=True)
class CustomerOutlook:
    """Churn and spend models over daily customer spend as of a cutoff. Later data is only used to report actuals."""

    days: DataFrame
    cutoff: date
    horizon_months: int = 6

    @classmethod
    def of(
        cls, sales: SalesAggregator, cutoff: date, horizon_months: int = 6
    ) -> CustomerOutlook:
        daily_sales = sales.dated(
            until=shift_months(cutoff, horizon_months)
        ).by_customer("sale_date")
        return cls(
            materialize(daily_sales.select("customer_sk", "sale_date", "revenue")),
            cutoff,
            horizon_months,
        )

    def train_churn(self, model_layer: Layer) -> None:
        """Fit and save a logistic regression for churn, defined as no purchase within the horizon."""
        weights = fit_weights(
            self._examples(), list(FEATURES), expr("next_visits = 0"), "binomial"
        )
        save_weights(model_layer, CHURN_MODEL, weights)

    def churn(self, model_layer: Layer) -> DataFrame:
        """Return each customer's ``churn_probability`` from the saved model, and whether they ``churned``."""
        log_odds = linear_predictor(
            load_weights(model_layer, CHURN_MODEL), list(FEATURES)
        )
        probability = (1 / (1 + exp(-log_odds))).alias("churn_probability")
        return self._present().select(
            "customer_sk", probability, expr("next_visits = 0 AS churned")
        )

    def train_spend(self, model_layer: Layer) -> None:
        """Fit and save a Poisson regression for the number of visits, along with the mean spend per visit.

        Spend is heavy-tailed. Modelling visit count and spend per visit separately is far more stable
        than regressing on spend directly.
        """
        weights = fit_weights(
            self._examples(), list(FEATURES), col("next_visits"), "poisson"
        )
        (mean_visit_spend,) = (
            self._present()
            .selectExpr("coalesce(avg(double(past_spend) / visits), 0)")
            .first()
        )
        save_weights(
            model_layer, SPEND_MODEL, weights | {EXPECTED_VISIT_SPEND: mean_visit_spend}
        )

    def spend(self, model_layer: Layer) -> DataFrame:
        """Return each customer's ``past_spend``, ``predicted_spend`` from the saved model, and ``actual_spend``."""
        weights = load_weights(model_layer, SPEND_MODEL)
        horizon_days = (
            shift_months(self.cutoff, self.horizon_months) - self.cutoff
        ).days
        predicted_visits = least(
            exp(linear_predictor(weights, list(FEATURES))), lit(horizon_days)
        )
        spend_per_visit = (
            col("past_spend") + PRIOR_VISITS * weights[EXPECTED_VISIT_SPEND]
        ) / (col("visits") + PRIOR_VISITS)
        prediction = greatest(predicted_visits * spend_per_visit, lit(0.0))
        return self._present().select(
            "customer_sk",
            "past_spend",
            prediction.alias("predicted_spend"),
            col("next_spend").alias("actual_spend"),
        )

    def _examples(self) -> DataFrame:
        return self._standings(
            shift_months(self.cutoff, -self.horizon_months), self.cutoff
        )

    def _present(self) -> DataFrame:
        return self._standings(
            self.cutoff, shift_months(self.cutoff, self.horizon_months)
        )

    def _standings(self, as_of: date, horizon_end: date) -> DataFrame:
        """Compute features for customers who had bought by ``as_of``, and ``next_*`` outcomes up to ``horizon_end``."""
        with_age = self.days.filter(col("sale_date") <= horizon_end).withColumn(
            "age", datediff(lit(as_of), "sale_date")
        )
        customers = with_age.groupBy("customer_sk").agg(
            expr("min(age) FILTER (WHERE age >= 0) AS days_silent"),
            expr("max(age) AS days_known"),
            expr("count_if(age >= 0) AS visits"),
            expr(
                "sum(pow(0.5, age / 90)) FILTER (WHERE age >= 0) AS visits_this_quarter"
            ),
            expr(
                "sum(pow(0.5, age / 365)) FILTER (WHERE age >= 0) AS visits_this_year"
            ),
            amount_or_zero(expr("sum(revenue) FILTER (WHERE age >= 0)")).alias(
                "past_spend"
            ),
            expr("count_if(age < 0) AS next_visits"),
            amount_or_zero(expr("sum(revenue) FILTER (WHERE age < 0)")).alias(
                "next_spend"
            ),
        )
        features = {name: expr(formula) for name, formula in FEATURES.items()}
        return customers.filter("visits > 0").withColumns(features)
