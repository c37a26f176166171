"""Tests that evaluate models against simple baselines on post-cutoff data and check for data leakage."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_tables_equal, collect_sorted_rows, run_duckdb
from tests.executions import get_query_plan, scratch_plans
from tests.shop import to_date_key
from tillhouse.models import queries, recommendations
from tillhouse.models.clusters import SCALED_FEATURE_COLUMNS
from tillhouse.reporting_dates import HALF_YEAR_END, LAST_CLOSE, YEAR_END
from tillhouse.rfm.duckdb_sql import RFM_DEFAULTS
from tillhouse.sales.duckdb_sql import SALES_ENRICHED
from tillhouse.sources.catalog import MissingTableError

SIZES = ["sf0.01", "sf0.1"]
# Maps each sales model to its cutoff date and ground-truth columns.
FORECASTS = {
    "churn_prediction": (HALF_YEAR_END, ["churned"]),
    "customer_spend_forecast": (HALF_YEAR_END, ["actual_spend"]),
    "daily_revenue_forecast": (LAST_CLOSE, ["actual_revenue"]),
    "item_recommendations": (HALF_YEAR_END, []),
}


def read_dated_lines(data_dir) -> pd.DataFrame:
    sql = f"""
    SELECT customer_sk, item_sk, coalesce(item_category, '?') AS item_category, channel, sale_date,
           sale_amount::DOUBLE AS amount
    FROM ({SALES_ENRICHED}) WHERE sale_date <= DATE '{YEAR_END}'
    """
    return run_duckdb(data_dir, sql).to_pandas(integer_object_nulls=True)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def k_means_inertia(points: np.ndarray, seed: int) -> float:
    """Run k-means++ to convergence and return the within-cluster sum of squared distances."""
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < 7:
        min_distances = compute_squared_distances(centroids).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    labels = None
    while not np.array_equal(
        labels, labels := compute_squared_distances(centroids).argmin(axis=1)
    ):
        centroids = [points[labels == cluster].mean(axis=0) for cluster in range(7)]
    return compute_squared_distances(centroids).min(axis=1).sum()


@pytest.mark.parametrize("size", SIZES)
def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(spark, data, size):
    sales = read_dated_lines(data / size)
    last_sale = (
        sales[sales.sale_date <= HALF_YEAR_END].groupby("customer_sk").sale_date.max()
    )
    result = (
        queries.churn_prediction(spark, str(data / size))
        .toPandas()
        .set_index("customer_sk")
        .sort_index()
    )

    assert list(result.index) == list(last_sale.index)
    assert (
        result.churned
        != result.index.isin(sales[sales.sale_date > HALF_YEAR_END].customer_sk)
    ).all()
    recency_auc = area_under_curve(-last_sale.map(date.toordinal), result.churned)
    assert (
        area_under_curve(result.churn_probability, result.churned) >= recency_auc - 0.02
    )
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() <= 0.85 * result.churned.var(ddof=0)


@pytest.mark.parametrize("size", SIZES)
def test_spend_forecast_beats_mean_and_past_spend_baselines(spark, data, size):
    sales = read_dated_lines(data / size)
    result = (
        queries.customer_spend_forecast(spark, str(data / size))
        .toPandas()
        .set_index("customer_sk")
        .astype(float)
    )
    holdout_spend = (
        sales[sales.sale_date > HALF_YEAR_END].groupby("customer_sk").amount.sum()
    )
    actual = result.actual_spend

    assert np.allclose(actual, holdout_spend.reindex(result.index, fill_value=0))
    assert (result.predicted_spend - actual).abs().mean() <= 0.85 * (
        actual.mean() - actual
    ).abs().mean()
    rank_correlations = result.rank().corr().actual_spend
    assert rank_correlations.predicted_spend > rank_correlations.past_spend


def test_revenue_forecast_beats_trailing_year_daily_mean(spark, data):
    sales = read_dated_lines(data / "sf0.1")
    series_keys = ["item_category", "channel"]
    past_year = sales[sales.sale_date.between(LAST_CLOSE - timedelta(364), LAST_CLOSE)]
    result = (
        queries.daily_revenue_forecast(spark, str(data / "sf0.1"))
        .toPandas()
        .fillna({"item_category": "?"})
    )
    daily_mean = result.join(
        past_year.groupby(series_keys).amount.sum() / 365, on=series_keys
    ).amount.fillna(0)
    actual = result.actual_revenue.astype(float)

    assert (
        len(result)
        == 31 * sales[sales.sale_date <= LAST_CLOSE].groupby(series_keys).ngroups
    )
    assert actual.sum() == pytest.approx(
        sales[sales.sale_date > LAST_CLOSE].amount.sum()
    )
    assert (result.forecast_revenue - actual).abs().sum() <= 0.9 * (
        daily_mean - actual
    ).abs().sum()


@pytest.mark.parametrize("size", SIZES)
def test_recommendations_approach_best_seller_hit_rate_with_higher_coverage(
    spark, data, size
):
    sales = read_dated_lines(data / size).dropna()
    is_train = sales.sale_date <= HALF_YEAR_END
    train, holdout = (
        split.groupby("customer_sk").item_sk.agg(set)
        for split in (sales[is_train], sales[~is_train])
    )
    buyer_counts = Counter(item for items in train for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = train.map(
        lambda seen: set(
            [item for item in best_sellers[: len(seen) + 10] if item not in seen][:10]
        )
    )
    result = (
        queries.item_recommendations(spark, str(data / size))
        .toPandas()
        .groupby("customer_sk")
        .item_sk.agg(set)
    )

    def count_hits(recommended: pd.Series) -> int:
        return sum(
            bool(items & holdout.get(customer, set()))
            for customer, items in recommended.items()
        )

    assert count_hits(result) >= 0.75 * count_hits(baseline)
    assert len(set().union(*result)) >= 2 * len(set().union(*baseline))


def test_recommendations_match_brute_force_top_k(
    spark, shop, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 7)
    rng = random.Random(1)
    classes = {
        item: rng.choice(["lamps", "lamps", "rugs", "kites", None])
        for item in range(40)
    }
    history = {
        customer: set(rng.sample(range(40), size))
        for customer, size in enumerate([40, 36, 25, *[1, 3, 6] * 9])
    }
    for item, item_class in classes.items():
        shop.item(item, item_class=item_class)
    for customer, items in history.items():
        shop.customer(customer)
        for item in [*items, min(items), -1]:
            shop.sale(customer=customer, item=item, day="2024-05-01")
    result = (
        queries.item_recommendations(spark, shop.save())
        .toPandas()
        .sort_values("item_rank")
    )

    buyer_counts = Counter(item for items in history.values() for item in items)
    class_totals = Counter(classes[item] for item in buyer_counts.elements())
    prior = recommendations.PRIOR_PURCHASES
    for customer, seen in history.items():
        class_affinity = Counter(classes[item] for item in seen)
        scores = {
            item: count
            * (
                class_affinity[classes[item]] / class_totals[classes[item]]
                + prior / buyer_counts.total()
            )
            for item, count in buyer_counts.items()
            if item not in seen
        }
        top_k = result[result.customer_sk == customer]
        assert list(top_k.item_rank) == list(range(1, min(10, len(scores)) + 1))
        assert list(top_k.score * (len(seen) + prior)) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert list(top_k.score * (len(seen) + prior)) == pytest.approx(
            [scores[item] for item in top_k.item_sk]
        )


@pytest.mark.parametrize("name", FORECASTS)
def test_post_cutoff_and_undated_sales_do_not_leak_into_predictions(spark, shop, name):
    (cutoff, label_columns), rng = FORECASTS[name], random.Random(2)
    for key in range(40):
        shop.customer(key)
        shop.item(key, rng.choice(["Home", None]), rng.choice(["lamps", "rugs"]))

    def add_sales_and_predict(days):
        for day in days:
            shop.sale(
                customer=rng.randrange(40),
                item=rng.randrange(40),
                day=day,
                amount=rng.randrange(-5, 90),
            )
        return getattr(queries, name)(spark, shop.save()).drop(*label_columns).toArrow()

    before = add_sales_and_predict(
        cutoff - timedelta(rng.randrange(800)) for _ in range(200)
    )
    after = add_sales_and_predict(
        [None, *(cutoff + timedelta(days) for days in range(1, 60))]
    )
    assert_tables_equal(after, before)


@pytest.mark.parametrize(
    "name", ["churn_prediction", "customer_spend_forecast", "rfm_clusters"]
)
def test_saved_model_scores_without_retraining(spark, awkward, catalog, name):
    query = getattr(queries, name)
    with pytest.raises(MissingTableError):
        query(spark, awkward, catalog=catalog, train=False)
    expected = query(spark, awkward, catalog=catalog).toArrow()
    assert_tables_equal(
        query(spark, awkward, catalog=catalog, train=False).toArrow(), expected
    )


@pytest.mark.parametrize("size", SIZES)
def test_cluster_inertia_is_close_to_best_of_ten_k_means_runs(spark, data, size):
    result = (
        queries.rfm_clusters(spark, str(data / size))
        .toPandas()
        .sort_values("customer_sk")
    )
    metrics = (
        run_duckdb(data / size, f"{RFM_DEFAULTS} ORDER BY customer_sk")
        .to_pandas()
        .drop(columns="customer_sk")
    )
    log_metrics = np.log1p(metrics.astype(float).clip(lower=0).to_numpy())
    points = result[list(SCALED_FEATURE_COLUMNS)].to_numpy()
    assert np.allclose(
        points, (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0)
    )

    centroids = result.groupby("cluster_id")[list(SCALED_FEATURE_COLUMNS)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(7))
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), result.cluster_id].sum()
    assert inertia <= 1.3 * min(k_means_inertia(points, seed) for seed in range(10))


@pytest.mark.parametrize("size", SIZES)
def test_most_item_categories_are_predicted_correctly(spark, data, size):
    result = queries.item_category_prediction(spark, str(data / size)).toPandas()
    labelled = result.dropna(subset="known_category")
    assert result.predicted_category.isin(labelled.known_category).all()
    assert (labelled.known_category == labelled.predicted_category).mean() >= 0.75


def test_mislabelled_item_is_classified_without_its_own_label(
    spark, shop, like_a_cluster
):
    for key in range(12):
        shop.item(
            key,
            " TOYS" if key % 2 else "Home",
            text="red kite string" if key % 2 else "brass desk lamp",
        )
    shop.item(20, "Garden", text=f"{'filler ' * 3000} brass lamp")
    shop.item(21, "", text="kite")
    shop.item(22, None, text=None)
    result = queries.item_category_prediction(spark, shop.save())
    assert collect_sorted_rows(result.where("item_sk IN (1, 20, 21)")) == [
        (1, "toys", "toys", False),
        (20, "garden", "home", True),
        (21, None, "toys", False),
    ]
    assert result.where("predicted_category IS NULL").count() == 0


def add_december_promotion(shop, promo_sk):
    period = {
        "p_start_date_sk": to_date_key("2024-12-01"),
        "p_end_date_sk": to_date_key("2024-12-20"),
    }
    shop.add("promotion", p_promo_sk=promo_sk, p_promo_id=f"P{promo_sk}", **period)


def test_uplift_captures_incremental_sales_and_discounts_but_not_seasonality(
    spark, shop
):
    rng = random.Random(3)
    for promo_sk in (1, 2, 3, 4):
        add_december_promotion(shop, promo_sk)
    shop.add("promotion", p_promo_sk=5, p_promo_id="P5")
    for day, item in product(
        (date(2024, 11, 1) + timedelta(days) for days in range(50)), (1, 2, 3, 8, 9)
    ):
        is_peak = day.month == 12
        promo = item if is_peak and item in (2, 3) else None
        for _ in range((40 if is_peak else 20) + rng.randint(-2, 2)):
            shop.sale(
                item=item, day=day, promo_sk=promo, amount=8 if promo == 2 else 10
            )
        for _ in range(25 if is_peak and item == 1 else 0):
            shop.sale(item=1, day=day, promo_sk=1, amount=9)

    incremental, discount, no_effect, unused, undated = (
        queries.promotion_uplift(spark, shop.save()).orderBy("promo_sk").collect()
    )
    assert 0 < incremental.uplift_low < 500 * 9 < incremental.uplift_high
    assert discount.uplift_low < -2 * discount.line_count < discount.uplift_high < 0
    assert -500 < no_effect.uplift_low < 0 < no_effect.uplift_high < 500
    assert (unused.uplift_revenue, undated.uplift_revenue) == (0, None)


def test_uplift_returns_one_row_per_promotion_for_dirty_input_and_none_for_empty(
    spark, awkward, empty
):
    rows = queries.promotion_uplift(spark, awkward).collect()
    assert sorted(row.promo_sk for row in rows) == list(range(1, 9))
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert queries.promotion_uplift(spark, empty).isEmpty()


def test_uplift_control_group_excludes_exactly_the_promoted_items(
    spark, shop, like_a_cluster
):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(day) for day in range(300)]
    periods = {
        promo: (start := rng.randrange(30, 270), start + rng.randrange(20))
        for promo in range(25)
    }
    for promo, (start, end) in periods.items():
        period = {
            "p_start_date_sk": to_date_key(days[start]),
            "p_end_date_sk": to_date_key(days[end]),
        }
        shop.add("promotion", p_promo_sk=promo, p_promo_id=f"P{promo}", **period)
    items = [None, *range(40)]
    sales = [
        (rng.choice(items), day, None, rng.randrange(1, 90))
        for day in range(300)
        for _ in range(12)
    ]
    for (promo, (start, end)), _ in product(periods.items(), range(30)):
        sales.append(
            (
                rng.choice(items),
                rng.randint(start - 1, end + 1),
                promo,
                rng.randrange(1, 90),
            )
        )
    for item, day, promo, amount in sales:
        shop.sale(item=item, day=days[day], promo_sk=promo, amount=amount)

    def is_promo_sale(item, day, promo):
        return (
            None not in (item, promo) and periods[promo][0] <= day <= periods[promo][1]
        )

    promo_counts = Counter(
        (item, promo)
        for item, day, promo, _ in sales
        if is_promo_sale(item, day, promo)
    )
    rows = queries.promotion_uplift(spark, shop.save()).collect()
    assert len(rows) == len(periods)
    for row in rows:
        start, end = periods[row.promo_sk]
        overlapping_promos = {
            promo
            for promo, (first, last) in periods.items()
            if first <= end and last >= start - 28
        }
        excluded = {
            item
            for (item, promo), count in promo_counts.items()
            if count > 1 and promo in overlapping_promos
        }
        treatment, control = Counter(), Counter()
        for item, day, promo, amount in (
            sale for sale in sales if start - 28 <= sale[1] <= end
        ):
            is_only_promo_sale = (
                promo == row.promo_sk
                and is_promo_sale(item, day, promo)
                and promo_counts[item, promo] == 1
            )
            if promo_counts[item, row.promo_sk] and not is_only_promo_sale:
                treatment[day >= start] += amount
            elif is_only_promo_sale or item not in excluded:
                control[day >= start] += amount
        assert row.item_revenue == treatment[True]
        assert row.baseline_revenue == pytest.approx(
            control[True] * treatment[False] / control[False]
        )


def test_uplift_plan_does_not_use_collect_list(spark, awkward):
    with scratch_plans() as plans:
        plans.append(get_query_plan(queries.promotion_uplift(spark, awkward)))
    assert not any("collect_list" in plan for plan in plans)


def test_ineffective_promotion_on_rarely_sold_items_has_no_uplift(spark, shop):
    rng = random.Random(4)
    add_december_promotion(shop, 1)
    for day, _ in product(
        (date(2024, 11, 1) + timedelta(days) for days in range(50)), range(200)
    ):
        shop.sale(
            item=rng.randrange(5000),
            day=day,
            promo_sk=1 if day.month == 12 and rng.random() < 0.3 else None,
        )
    result = queries.promotion_uplift(spark, shop.save()).first()
    assert abs(result.uplift_revenue) < 0.15 * float(result.revenue)


@pytest.mark.parametrize(
    "name", [*FORECASTS, "rfm_clusters", "item_category_prediction"]
)
def test_models_handle_empty_and_minimal_training_data(spark, empty, shop, name):
    query = getattr(queries, name)
    assert query(spark, empty).count() == 0
    for key in (1, 2):
        shop.customer(key)
        shop.item(key)
        shop.sale(customer=key, item=key, day="2023-05-01", amount=-key)
    rows = query(spark, shop.save()).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
