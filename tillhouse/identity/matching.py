"""Fuzzy-match feed buyers to customer accounts by name and location when there is no email match.

Candidate names are found by symmetric deletion: deleting at most one character from each must make
them equal, which covers an insertion, deletion, substitution or transposition. Joining on deletion
variants finds every such pair, wherever the edit occurs, without comparing all pairs within a city.
Names are deduplicated before that join; locations are matched afterwards with an equi-join.

Broadcast joins are avoided throughout. Both sides of each join grow with the customer count, and
Spark's size estimates come from compressed files, which ignore the exploded deletion variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    rank,
    regexp_replace,
)

from tillhouse.functions.text import normalize_text
from tillhouse.identity.accounts import build_email_lookup
from tillhouse.operators.joins import look_up
from tillhouse.orders.feed import buyer
from tillhouse.sales.dimensions import ADDRESS, CUSTOMER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables

# In a very short name, a single edit indicates a different name rather than a typo.
MIN_NAME_SIMILARITY = 0.8

# Locations match if city or state is equal and neither conflicts. Each account gets a join key for its
# full location ('' for a missing field), plus one per field for buyers who lack the other field.
ACCOUNT_LOCATION_KEYS_SQL = """array(
    array(coalesce(city, ''), coalesce(state, '')),
    if(city IS NULL, NULL, array(city, NULL)),
    if(state IS NULL, NULL, array(NULL, state)))"""
BUYER_LOCATION_KEYS_SQL = """CASE
    WHEN city IS NOT NULL AND state IS NOT NULL
        THEN map('city_and_state', array(city, state), 'city', array(city, ''), 'state', array('', state))
    WHEN city IS NOT NULL THEN map('city', array(city, NULL))
    WHEN state IS NOT NULL THEN map('state', array(NULL, state)) END"""
# Weight applied to the name similarity for each type of location match.
LOCATION_WEIGHT_SQL = (
    "CASE matched_on WHEN 'city_and_state' THEN 1.0 WHEN 'city' THEN 0.9 ELSE 0.7 END"
)

PROFILE_COLUMNS = ["buyer_name", "city", "state"]


def find_unknown_buyers(records: DataFrame, tables: Tables) -> DataFrame:
    """Count ``records`` per email, name, city and state where the email is missing or matches no account."""
    buyers = records.groupBy(
        buyer().alias("email"),
        _normalize_name("customer_name").alias("buyer_name"),
        normalize_text("customer_city").alias("city"),
        normalize_text("customer_state").alias("state"),
    ).agg(expr("count(*) AS records"))
    return look_up(
        buyers,
        build_email_lookup(tables).select("email"),
        "email",
        "left_anti",
        may_broadcast=False,
    )


def match_buyers(records: DataFrame, tables: Tables) -> DataFrame:
    """Return each buyer from ``find_unknown_buyers`` with its best-matching account, or nulls if none matches.

    ``match_score`` is the name similarity, weighted down when only the city or the state matches.
    ``candidates`` counts the accounts tied at that score. Ties resolve to the smallest ``customer_sk``,
    so a count above 1 flags a match for review.
    """
    buyers = materialize(find_unknown_buyers(records, tables))
    best_matches = materialize(
        _select_best_matches(buyers.select(*PROFILE_COLUMNS).distinct(), tables)
    )
    # Packing the profile columns into one array makes the join null-safe.
    join_key = {"profile": array(*PROFILE_COLUMNS)}
    matches_by_profile = best_matches.withColumns(join_key).drop(*PROFILE_COLUMNS)
    matched = look_up(
        buyers.withColumns(join_key), matches_by_profile, "profile", may_broadcast=False
    )
    return matched.drop("profile").withColumnRenamed("email", "buyer_email")


def _select_best_matches(profiles: DataFrame, tables: Tables) -> DataFrame:
    customers = CUSTOMER.select(tables, *CUSTOMER.attributes)
    customers_with_address = ADDRESS.attach(
        customers, tables, "city", "region", may_broadcast=False
    )
    normalized_customers = customers_with_address.select(
        "customer_sk",
        _normalize_name(
            concat_ws(" ", "customer_first_name", "customer_last_name")
        ).alias("account_name"),
        normalize_text("city").alias("city"),
        normalize_text("region").alias("state"),
    )
    accounts = materialize(
        normalized_customers.filter("account_name IS NOT NULL")
        .withColumn("place", explode(array_compact(expr(ACCOUNT_LOCATION_KEYS_SQL))))
        .groupBy("account_name", "place")
        .agg(F.min("customer_sk").alias("customer_sk"), expr("count(*) AS candidates"))
    )
    similar_names = materialize(_find_similar_names(profiles, accounts))
    scored = (
        look_up(profiles, similar_names, "buyer_name", "inner", may_broadcast=False)
        .selectExpr("*", f"explode({BUYER_LOCATION_KEYS_SQL}) AS (matched_on, place)")
        .join(accounts.hint("merge"), ["account_name", "place"])
        .withColumn("match_score", expr(f"name_similarity * {LOCATION_WEIGHT_SQL}"))
    )
    is_best = (
        rank().over(Window.partitionBy(*PROFILE_COLUMNS).orderBy(desc("match_score")))
        == 1
    )
    return (
        scored.withColumn("is_best", is_best)
        .filter("is_best")
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            expr(
                "min(struct(customer_sk, account_name, matched_on, name_similarity, match_score)) AS account"
            ),
            F.sum("candidates").alias("candidates"),
        )
        .select(*PROFILE_COLUMNS, "account.*", "candidates")
    )


def _find_similar_names(buyers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return all similar ``buyer_name`` and ``account_name`` pairs with their ``name_similarity`` (at most 1)."""
    similarity = "1 - levenshtein(buyer_name, account_name, 2) / greatest(length(buyer_name), length(account_name))"
    return (
        _hash_deletion_variants(buyers, "buyer_name")
        .join(
            _hash_deletion_variants(accounts, "account_name").hint("merge"), "spelling"
        )
        .drop("spelling")
        .distinct()
        .withColumn("name_similarity", expr(similarity))
        .filter(col("name_similarity").between(MIN_NAME_SIMILARITY, 1))
    )


def _hash_deletion_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each distinct name into hashes of the name itself and its single-character deletion variants."""
    hashes_sql = f"transform(sequence(1, length({name_col}) + 1), at -> xxhash64(overlay({name_col}, '', at, 1)))"
    names = df.select(name_col).dropna().distinct()
    return names.withColumn("spelling", expr(f"explode(array_distinct({hashes_sql}))"))


def _normalize_name(text: Column | str) -> Column:
    return normalize_text(regexp_replace(text, r"(?U)\s+", " "))
