"""Dimension table definitions and helpers for joining them to sales lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.operators.joins import HotKeys, look_up
from tillhouse.sources.tables import Tables


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its column mapping.

    ``key`` is the join key in the sales lines and corresponds to ``source_key`` in the dimension.
    ``attributes`` maps conformed column names to source column names.
    """

    table: str
    source_key: str
    key: str
    attributes: Mapping[str, str]

    def select(self, tables: Tables, *attributes: str) -> DataFrame:
        """Select the join key and the given attributes, aliased to their conformed names."""
        attribute_exprs = (f"{self.attributes[name]} AS {name}" for name in attributes)
        return tables[self.table].selectExpr(
            f"{self.source_key} AS {self.key}", *attribute_exprs
        )

    def attach(
        self,
        lines: DataFrame,
        tables: Tables,
        *attributes: str,
        hot_keys: HotKeys | None = None,
        may_broadcast: bool = True,
    ) -> DataFrame:
        """Left join attributes to sales lines, mitigating skew from hot keys. Unmatched lines get a null key."""
        dim_df = self._marked(tables, attributes)
        joined_df = look_up(
            lines,
            dim_df,
            self.key,
            hot_keys=hot_keys,
            may_broadcast=may_broadcast,
            hashed=True,
        )
        return self._keep_found_key(joined_df)

    def attach_to_totals(
        self, totals: DataFrame, tables: Tables, *attributes: str
    ) -> DataFrame:
        """Join like ``attach``, for rows that are already aggregated by the join key and need no skew handling."""
        return self._keep_found_key(
            totals.join(self._marked(tables, attributes), self.key, "left")
        )

    def _marked(self, tables: Tables, attributes: tuple[str, ...]) -> DataFrame:
        return self.select(tables, *attributes).selectExpr("*", f"{self.key} AS _found")

    def _keep_found_key(self, joined_df: DataFrame) -> DataFrame:
        return joined_df.selectExpr(
            f"_found AS {self.key}", f"* EXCEPT ({self.key}, _found)"
        )


CUSTOMER = Dimension(
    "customer_dim",
    "c_customer_sk",
    "customer_sk",
    {
        "customer_first_name": "c_first_name",
        "customer_last_name": "c_last_name",
        "email": "c_email_address",
        "address_sk": "c_current_addr_sk",
    },
)
ITEM = Dimension(
    "item_dim",
    "i_item_sk",
    "item_sk",
    {
        "item_category": "i_category",
        "item_class": "i_class",
        "item_price": "i_current_price",
        "product_name": "i_product_name",
        "brand": "i_brand",
        "description": "i_item_desc",
    },
)
ADDRESS = Dimension(
    "customer_address",
    "ca_address_sk",
    "address_sk",
    {"region": "ca_state", "city": "ca_city"},
)
STORE_DIM = Dimension(
    "store_dim",
    "s_store_sk",
    "store_sk",
    {"store_name": "s_store_name", "floor_space": "s_floor_space"},
)
PROMOTION = Dimension(
    "promotion",
    "p_promo_sk",
    "promo_sk",
    {
        "promo_name": "p_promo_name",
        "promo_cost": "p_cost",
        "start_date_sk": "p_start_date_sk",
        "end_date_sk": "p_end_date_sk",
    },
)
DATE_DIM = Dimension("date_dim", "d_date_sk", "date_sk", {"sale_date": "d_date"})


def find_dimension_hot_keys(
    lines: DataFrame, first_dim: Dimension, *other_dims: Dimension
) -> HotKeys:
    """Find the hot join keys for multiple dimensions in a single pass over the sales lines."""
    return HotKeys(lines, [first_dim.key], [[dim.key] for dim in other_dims])


def join_date_dimension(
    df: DataFrame,
    tables: Tables,
    join_key: str = "date_sk",
    date_col: str = "sale_date",
) -> DataFrame:
    """Replace a date key with its calendar date, or null if the key is unmatched.

    The date dimension is always safe to broadcast: it has one row per day regardless of sales volume.
    """
    date_dim_df = DATE_DIM.select(tables, "sale_date").toDF(join_key, date_col)
    return df.join(broadcast(date_dim_df), join_key, "left").drop(join_key)
