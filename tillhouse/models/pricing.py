"""Estimate the price elasticity of demand from discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.dimensions import ITEM
from tillhouse.sources.tables import Tables


def estimate_price_elasticity(tables: Tables) -> DataFrame:
    """Fit a least squares regression of ln(quantity) on ln(sales price / list price) for each category."""
    lines = get_sales_lines(tables, "list_price", "sales_price").filter(
        "quantity > 0 AND list_price > 0 AND sales_price > 0"
    )
    # Whole cents are exact as doubles, so equal discount rates on different prices give an identical x.
    price_ratio = "double(sales_price * 100) / double(list_price * 100)"
    observations = lines.selectExpr(
        "item_sk", f"ln({price_ratio}) AS x", "ln(quantity) AS y"
    )
    moments = (
        ITEM.attach(observations, tables, "item_category")
        .groupBy("item_category")
        .agg(
            expr("count(*) AS line_count"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("covar_pop(x, y) AS covariance"),
            expr("if(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
            expr("if(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
        )
    )
    return moments.selectExpr(
        "item_category",
        "line_count",
        "covariance / variance_x AS elasticity",
        "mean_y - covariance / variance_x * mean_x AS intercept",
        "covariance * covariance / (variance_x * variance_y) AS r_squared",
    )
