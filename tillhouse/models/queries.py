"""Named queries for the models trained on sales data. Each takes a Spark session and the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, demand, pricing, recommendations, uplift
from tillhouse.models.clusters import ClusterModel
from tillhouse.models.outlook import CustomerOutlook
from tillhouse.reporting_dates import HALF_YEAR_END, LAST_CLOSE, YEAR_END
from tillhouse.rfm.scoring import customer_metrics
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables


def churn_prediction(
    spark: SparkSession,
    source: Source,
    as_of: date = HALF_YEAR_END,
    catalog: Catalog | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each customer's probability of making no purchase for six months, alongside the actual outcome."""
    model_layer = (catalog or Catalog.scratch(spark)).gold
    outlook = CustomerOutlook.of(SalesAggregator.from_source(spark, source), as_of)
    if train:
        outlook.train_churn(model_layer)
    return outlook.churn(model_layer)


def customer_spend_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = HALF_YEAR_END,
    catalog: Catalog | None = None,
    train: bool = True,
) -> DataFrame:
    """Forecast each customer's spend over the next six months, alongside their actual spend."""
    model_layer = (catalog or Catalog.scratch(spark)).gold
    outlook = CustomerOutlook.of(SalesAggregator.from_source(spark, source), as_of)
    if train:
        outlook.train_spend(model_layer)
    return outlook.spend(model_layer)


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = YEAR_END,
    catalog: Catalog | None = None,
    train: bool = True,
) -> DataFrame:
    """Group customers into seven clusters by recency, frequency and spend."""
    model_layer = (catalog or Catalog.scratch(spark)).gold
    metrics = materialize(
        customer_metrics(SalesAggregator.from_source(spark, source), as_of)
    )
    if train:
        ClusterModel.fit(metrics).save(model_layer)
    return ClusterModel.load(model_layer).assign(metrics)


def daily_revenue_forecast(
    spark: SparkSession, source: Source, as_of: date = LAST_CLOSE
) -> DataFrame:
    """Forecast one month of daily revenue per category and channel, alongside the actual revenue."""
    return demand.forecast_revenue(SalesAggregator.from_source(spark, source), as_of)


def item_recommendations(
    spark: SparkSession, source: Source, as_of: date = HALF_YEAR_END
) -> DataFrame:
    """Recommend ten items to each customer that they have not bought yet."""
    tables = open_tables(spark, source)
    return recommendations.recommend_items(
        SalesAggregator.from_star(tables).dated(until=as_of), tables
    )


def item_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each item's category from its text and flag likely mislabelled items."""
    return categories.predict_categories(open_tables(spark, source))


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of the quantity per sales line for each category."""
    return pricing.estimate_price_elasticity(open_tables(spark, source))


def promotion_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each promotion's incremental revenue over baseline sales, with a 95% confidence interval."""
    return uplift.estimate_promotion_uplift(open_tables(spark, source))
