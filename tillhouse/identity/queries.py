"""Named identity resolution queries. Each takes a SparkSession and the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.identity.accounts import resolve_identities, compute_person_segments
from tillhouse.identity.matching import match_buyers
from tillhouse.reporting_dates import YEAR_END
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.tables import Source, open_tables


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer accounts that belong to the same person."""
    return resolve_identities(open_tables(spark, source))


def person_rfm_segments(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Compute RFM scores and a segment for each person across all their accounts."""
    tables = open_tables(spark, source)
    return compute_person_segments(
        SalesAggregator.from_star(tables), resolve_identities(tables), as_of
    )


def feed_buyer_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match feed buyers without a known email to accounts by name similarity, city and state."""
    tables = open_tables(spark, source)
    return match_buyers(tables["order_feed"], tables)
