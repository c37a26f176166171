"""Sales line aggregations used by nearly every report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.money import sum_line_amounts, total
from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.sales.channels import get_sales_lines
from tillhouse.sales.dimensions import CUSTOMER, ITEM, join_date_dimension
from tillhouse.sources.tables import Source, Tables, open_tables

PERIODS = {
    "sale_date": "sale_date",
    "sale_month": "trunc(sale_date, 'month')",
    "sale_year": "year(sale_date)",
}


@dataclass(frozen=True)
class SalesAggregator:
    """Aggregates sales lines by ``channel``, ``item_category``, ``item_sk`` and the ``PERIODS``.

    ``SalesAggregator(lines)`` works on the enriched table. ``SalesAggregator.from_star(tables)``
    computes the same totals directly from the star schema: it joins only the required dimensions and
    pre-aggregates where possible, so a hot key such as a house account is a single row in the customer join.

    All totals include ``revenue``, ``units`` and ``line_count``.
    """

    lines: DataFrame
    dimensions: Tables | None = None

    @classmethod
    def from_star(cls, tables: Tables) -> SalesAggregator:
        return cls(get_sales_lines(tables), tables)

    @classmethod
    def from_source(cls, spark: SparkSession, source: Source) -> SalesAggregator:
        return cls.from_star(open_tables(spark, source))

    def where_date(self, condition: Column) -> SalesAggregator:
        """Filter the sales lines by a condition on ``sale_date``."""
        return replace(self, lines=self.select("sale_date").filter(condition))

    def dated(self, until: date | None = None) -> SalesAggregator:
        """Keep the lines with a non-null date, up to and including ``until`` if given."""
        sale_date = col("sale_date")
        return self.where_date(
            sale_date.isNotNull() if until is None else sale_date <= until
        )

    def select(self, *columns: str) -> DataFrame:
        """Return line-level rows with the requested columns populated. Other keys may still be unvalidated."""
        lines_df = self.lines
        if self.dimensions is not None and {"item_sk", "item_category"} & set(columns):
            lines_df = ITEM.attach(lines_df, self.dimensions, "item_category")
        period_columns = {
            name: expr(PERIODS[name]) for name in columns if name in PERIODS
        }
        if period_columns and "sale_date" not in lines_df.columns:
            lines_df = join_date_dimension(lines_df, self.dimensions)
        return lines_df.withColumns(period_columns) if period_columns else lines_df

    def totals(self, *group_by: str) -> DataFrame:
        """Aggregate by the ``group_by`` columns. Nulls form their own group."""
        if (
            self.dimensions is not None
            and "item_category" in group_by
            and not PERIODS.keys() & group_by
        ):
            non_item_columns = [
                name for name in group_by if name not in ("item_sk", "item_category")
            ]
            return (
                self.by_item(*non_item_columns)
                .groupBy(*group_by)
                .agg(*rollup_aggregates())
            )
        return self.select(*group_by).groupBy(*group_by).agg(*line_aggregates())

    def by_item(self, *group_by: str) -> DataFrame:
        """Aggregate by item and ``group_by``, including ``item_category``. Unmatched lines get a null item."""
        lines_df = self.select(*group_by)
        if self.dimensions is None:
            return lines_df.groupBy("item_sk", "item_category", *group_by).agg(
                *line_aggregates()
            )
        totals_df = lines_df.groupBy("item_sk", *group_by).agg(*line_aggregates())
        return ITEM.attach_to_totals(totals_df, self.dimensions, "item_category")

    def by_customer(self, *group_by: str, also: Sequence[Column] = ()) -> DataFrame:
        """Aggregate by known customer and ``group_by``, adding ``last_sale_date`` and any aggregates in ``also``."""
        totals_df = self._per_customer_key(group_by, also).filter(
            "customer_sk IS NOT NULL"
        )
        if self.dimensions is None:
            return totals_df
        customers_df = CUSTOMER.select(self.dimensions)
        if "item_sk" in group_by:
            # Periods, channels and categories are low-cardinality, but a house account can have a row for every item.
            return look_up(
                totals_df,
                customers_df,
                "customer_sk",
                "left_semi",
                HotKeys(self.lines, ["customer_sk"]),
            )
        return totals_df.join(customers_df, "customer_sk", "left_semi")

    def by_customer_key(
        self, *group_by: str, also: Sequence[Column] = (), partitions: int | None = None
    ) -> DataFrame:
        """Aggregate like ``by_customer``, but keep null and unmatched keys with ``is_known`` set to false.

        If ``partitions`` is given, the result is hash-partitioned by customer into that many partitions.
        """
        totals_df = self._per_customer_key(group_by, also)
        if partitions is not None:
            totals_df = totals_df.repartition(partitions, "customer_sk")
        if self.dimensions is None:
            return totals_df.withColumn("is_known", col("customer_sk").isNotNull())
        customers_df = CUSTOMER.select(self.dimensions).withColumn(
            "is_known", lit(True)
        )
        return totals_df.join(customers_df, "customer_sk", "left").withColumn(
            "is_known", col("is_known").isNotNull()
        )

    def _per_customer_key(
        self, group_by: Sequence[str], also: Sequence[Column]
    ) -> DataFrame:
        last_sale = F.max("sale_date").alias("last_sale_date")
        return (
            self.select("sale_date", *group_by)
            .groupBy("customer_sk", *group_by)
            .agg(*line_aggregates(), last_sale, *also)
        )


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from sales lines."""
    return [
        sum_line_amounts("sale_amount").alias("revenue"),
        expr("sum(quantity) AS units"),
        expr("count(*) AS line_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [
        total("revenue").alias("revenue"),
        expr("sum(units) AS units"),
        expr("sum(line_count) AS line_count"),
    ]
