"""Track file-level lineage for the bronze and silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from tillhouse.operators.frames import union_by_name
from tillhouse.orders.clean import (
    get_earliest_records,
    is_valid,
    project_with_sale_amount,
)
from tillhouse.orders.feed import CORRUPT_RECORD, FEED_FIELDS
from tillhouse.orders.landing import relative_source_path
from tillhouse.plans.stages import SILVER_ORDERS
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.scratch import materialize_briefly
from tillhouse.streaming.ingest import SOURCE_PATH, OrderIngest

ORDER_SOURCES = "web_order_sources"


def load_orders_with_lineage(catalog: Catalog, landing_dir: str) -> DataFrame:
    """Ingest new files with their paths, rebuild the clean orders, and count each file's rows in both tables.

    ``silver.web_order_sources`` maps each clean order to its source file, breaking ties by smallest
    path. Rows that were ingested without a path are grouped under a null ``source_path``.
    """
    ingest = OrderIngest(catalog, landing_dir, with_path=True)
    ingest.start().awaitTermination()
    path = relative_source_path(
        catalog.spark, landing_dir, SOURCE_PATH, "_source_file"
    ).alias("source_path")
    records = ingest.table().select(*FEED_FIELDS, CORRUPT_RECORD, path)

    deduped = project_with_sale_amount(
        get_earliest_records(records, "source_path"), "source_path"
    )
    with materialize_briefly(deduped.filter(is_valid())) as orders:
        catalog.silver.write(
            SILVER_ORDERS, orders.drop("source_path"), replace_schema=True
        )
        catalog.silver.write(ORDER_SOURCES, orders.select("order_id", "source_path"))

    loaded = records.selectExpr(
        "source_path",
        "true AS loaded_rows",
        f"{CORRUPT_RECORD} IS NOT NULL AS corrupt_rows",
    )
    clean = catalog.silver[ORDER_SOURCES].selectExpr(
        "source_path", "true AS clean_orders"
    )
    by_file = union_by_name([loaded, clean], fill_missing=True).groupBy("source_path")
    return by_file.agg(
        *(
            count_if(name).alias(name)
            for name in ("loaded_rows", "corrupt_rows", "clean_orders")
        )
    )
