"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import look_up
from tillhouse.rfm.scoring import (
    merge_totals_aggs,
    customer_totals,
    with_recency,
    with_rfm_scores,
)
from tillhouse.sales.dimensions import CUSTOMER
from tillhouse.sales.totals import SalesAggregator
from tillhouse.sources.tables import Tables

# Accounts match on first name, last name and address, or on email (padded with an empty last name and address 0).
MATCH_KEY = ["text", "last_name", "address_sk"]


def build_email_lookup(tables: Tables) -> DataFrame:
    """Return one row per normalised ``email`` with its minimum ``customer_sk``, so that joins never fan out."""
    accounts = (
        CUSTOMER.select(tables, "email")
        .withColumn("email", normalize_text("email"))
        .filter("email IS NOT NULL")
    )
    return accounts.groupBy("email").agg(F.min("customer_sk").alias("customer_sk"))


def resolve_identities(tables: Tables) -> DataFrame:
    """Return each account with its ``person_sk`` (the minimum ``customer_sk`` in its group) and ``group_size``.

    Accounts are linked transitively by matching email, or by matching name and address. Each account
    gets an edge only to the minimum account with the same match key. This yields the same connected
    components as linking all pairs, with at most one edge per account and match key.
    """
    accounts = CUSTOMER.select(tables, *CUSTOMER.attributes)
    match_keys = _build_match_keys(accounts)
    shared_keys = (
        match_keys.groupBy(*MATCH_KEY)
        .agg(expr("min(a) AS b"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        look_up(match_keys, shared_keys, MATCH_KEY, "inner").filter("a != b")
    )
    return accounts.join(
        components.withColumnRenamed("node", "customer_sk"), "customer_sk", "left"
    ).selectExpr(
        "customer_sk",
        "coalesce(component, customer_sk) AS person_sk",
        "coalesce(size, 1) AS group_size",
    )


def compute_person_segments(
    sales: SalesAggregator, identities: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute RFM scores for each person from ``resolve_identities``, across all their ``buying_accounts``.

    Scoring per account would count a loyal buyer with a new login as one churned and one new customer.
    """
    person_totals = (
        customer_totals(sales)
        .join(identities, "customer_sk")
        .groupBy("person_sk")
        .agg(expr("count(*) AS buying_accounts"), *merge_totals_aggs())
    )
    return with_rfm_scores(with_recency(person_totals, as_of))


def _build_match_keys(accounts: DataFrame) -> DataFrame:
    """Return up to two rows per account ``a``, one for each ``MATCH_KEY`` with no null fields."""
    email_key = (normalize_text("email"), lit(""), lit(0).cast("bigint"))
    name_address_key = (
        normalize_text("customer_first_name"),
        normalize_text("customer_last_name"),
        col("address_sk").cast("bigint"),
    )
    stacked_keys = stack(lit(2), *email_key, *name_address_key).alias(*MATCH_KEY)
    return accounts.select(
        col("customer_sk").cast("bigint").alias("a"), stacked_keys
    ).dropna()
