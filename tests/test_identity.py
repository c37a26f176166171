"""Tests for identity resolution and matching feed buyers to accounts. All personal data is synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tests.executions import get_query_plan, scratch_plans
from tillhouse.identity import queries
from tillhouse.identity.accounts import build_email_lookup, resolve_identities
from tillhouse.identity.matching import match_buyers
from tillhouse.orders import feed
from tillhouse.sources.tables import ParquetFolder

LOCATION_WEIGHTS = {(True, True): 1.0, (True, False): 0.9, (False, True): 0.7}


def test_accounts_link_transitively_by_email_and_name_ignoring_blanks(spark, shop):
    shop.customer(5, "Иван", "Petrov", "ivan@example.com", address=1)
    shop.customer(4, " ИВАН", "PETROV ", "work@example.com", address=1)
    shop.customer(3, None, None, " Work@Example.com")
    shop.customer(6, "Zoë", "Lee", "", address=2)
    shop.customer(7, "Zoe", "Lee", " ", address=2)
    shop.customer(8, "Ann", "Lee", address=None)
    shop.customer(9, "Ann", "Lee", address=None)
    groups = collect_sorted_rows(queries.customer_identity_groups(spark, shop.save()))
    assert groups == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 9, 1),
    ]


def edit_distance(left: str, right: str) -> int | None:
    """Return the edit distance if deleting at most one character from each name makes them equal, else None."""
    if left == right:
        return 0
    deletion_variants = [
        {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}
        for name in (left, right)
    ]
    if not deletion_variants[0] & deletion_variants[1]:
        return None
    return (
        1
        if len(left) != len(right) or sum(a != b for a, b in zip(left, right)) == 1
        else 2
    )


def score(buyer: tuple, account: tuple) -> float:
    """Return the match score for a buyer and an account, each a (name, city, state) tuple."""
    distance = edit_distance(buyer[0], account[0])
    similarity = (
        0 if distance is None else 1 - distance / max(len(buyer[0]), len(account[0]))
    )
    comparable_fields = [
        (left, right) for left, right in zip(buyer[1:], account[1:]) if left and right
    ]
    if similarity < 0.8 or any(left != right for left, right in comparable_fields):
        return 0
    location_matches = tuple(
        bool(left and right) for left, right in zip(buyer[1:], account[1:])
    )
    return similarity * LOCATION_WEIGHTS.get(location_matches, 0)


def test_buyer_matching_agrees_with_brute_force(spark, shop, like_a_cluster):
    rng = random.Random(1)
    locations = list(product(["salem", "dover", None], ["or", "tx", None]))
    names = [
        "maria okafor",
        "mario okafor",
        "zoë lindqvist",
        "al b",
        "christopher vanterpool",
    ]
    typos = [
        "mari okafor",
        "maria okafro",
        "zoe lindqvist",
        "al c",
        "xchristopher vanterpool",
        "nobody here",
    ]
    accounts = [(rng.choice(names), *rng.choice(locations)) for _ in range(30)]
    buyers = [(name, *location) for name in names + typos for location in locations]
    for key, (name, city, state) in enumerate(accounts):
        shop.address(key, city and city.upper(), state and f"{state} ")
        shop.customer(
            key, *name.title().split(), email=f"known{key}@example.com", address=key
        )
    for name, city, state in buyers:
        shop.order(
            "a",
            customer_email=None,
            customer_name=f" {name} ",
            customer_city=city,
            customer_state=state,
        )
    shop.order("b", customer_email="KNOWN1@example.com", customer_name="maria okafor")
    shop.order("c", customer_email="new@example.com", customer_name=None)

    matches = queries.feed_buyer_matching(spark, shop.save())
    with_email = matches.filter("buyer_email IS NOT NULL")
    assert collect_sorted_rows(with_email, "buyer_email", "customer_sk") == [
        ("new@example.com", None)
    ]
    actual = {
        (row.buyer_name, row.city, row.state): row
        for row in matches.filter("buyer_email IS NULL").collect()
    }
    assert actual.keys() == set(buyers)
    for buyer, match in actual.items():
        scores = [score(buyer, account) for account in accounts]
        best_keys = [
            key
            for key, value in enumerate(scores)
            if value and value == pytest.approx(max(scores))
        ]
        assert (match.customer_sk, match.candidates or 0) == (
            min(best_keys, default=None),
            len(best_keys),
        ), buyer
        assert (match.match_score or 0) == pytest.approx(max(scores))


def test_match_rate_and_precision_for_known_buyers_with_masked_emails(spark, sample):
    tables = ParquetFolder(spark, sample)
    identities = resolve_identities(tables)
    email_lookup = build_email_lookup(tables).join(identities, "customer_sk")
    # Replace the email with the ground-truth person key, which matches no account but is carried into the output.
    records = (
        tables["order_feed"]
        .withColumn("email", feed.buyer())
        .join(email_lookup, "email")
    )
    matches = match_buyers(
        records.withColumn("customer_email", col("person_sk").cast("string")), tables
    )

    results = matches.join(identities, "customer_sk", "left").selectExpr(
        "buyer_email = person_sk AS is_right"
    )
    match_rate, precision = results.selectExpr(
        "count(is_right) / count(*)", "count_if(is_right) / count(is_right)"
    ).first()
    assert match_rate >= 0.85 and precision >= 0.98


def test_empty_input_returns_no_matches(spark, empty):
    assert queries.feed_buyer_matching(spark, empty).count() == 0


def test_matching_does_not_broadcast_names(spark, awkward):
    with scratch_plans() as plans:
        plans.append(get_query_plan(queries.feed_buyer_matching(spark, awkward)))
    assert any("spelling" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
