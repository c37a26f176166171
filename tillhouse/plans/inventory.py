"""List the tables in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.operators.frames import create_small_df, union_by_name
from tillhouse.sources.catalog import Catalog

INVENTORY_SCHEMA = "layer string, table_name string, column_count int, row_count bigint"


def build_inventory(catalog: Catalog) -> DataFrame:
    """Return the column and row counts of each stored table, as read through its qualified SQL name."""
    catalog.attach()
    entries = [create_small_df(catalog.spark, [], INVENTORY_SCHEMA)]
    for layer_name, layer in catalog.layers.items():
        for table in layer.tables():
            df = catalog.spark.table(layer.qualified(table))
            entry = df.agg(
                lit(layer_name), lit(table), lit(len(df.columns)), count("*")
            )
            entries.append(entry.toDF(*entries[0].columns))
    return union_by_name(entries)
