"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lead,
    sequence,
    when,
)


def fill_missing_dates(
    df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill in each ``by`` group's missing dates between the global minimum and maximum of ``date_col``.

    The other columns are 0 in the added rows. ``df`` must have one row per group and date, so the
    date range bounds the size of the windows used here.
    """
    global_window = Window.partitionBy()
    series_window = Window.partitionBy(*by).orderBy(date_col)
    fill_start = coalesce(
        date_add(lag(date_col).over(series_window), 1),
        F.min(date_col).over(global_window),
    )
    fill_end = when(
        lead(date_col).over(series_window).isNull(), F.max(date_col).over(global_window)
    ).otherwise(col(date_col))
    exploded = df.withColumn("_days", sequence(fill_start, fill_end)).withColumn(
        "_day", explode("_days")
    )
    measures = [name for name in df.columns if name != date_col and name not in by]
    return exploded.selectExpr(
        *by,
        f"_day AS {date_col}",
        *(f"if(_day = {date_col}, {name}, 0) AS {name}" for name in measures),
    )
