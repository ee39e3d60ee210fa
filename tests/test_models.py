"""Evaluate models on a holdout period after the training cutoff and check for future data leakage."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from adtrail.plans.fraud.bots import bot_scores
from adtrail.plans.models.churn import FEATURES, predict_churn
from adtrail.plans.models.click_model import predict_clicks
from adtrail.plans.models.evaluation import METRICS_SCHEMA
from adtrail.plans.models.forecast import forecast_traffic, traffic_forecast
from adtrail.plans.models.recommendations import product_recommendations, recommend
from adtrail.plans.models.segments import COUNT_COLUMNS, segment_users
from adtrail.schemas import HISTORY_SCHEMA
from adtrail.sources.datasets import read_table
from adtrail.sources.tables import Table
from adtrail.sql import load_sibling_sql
from adtrail.streaming.scoring import stream_conversion_scoring
from tests.awkward_tables import write_tables
from tests.support import (
    timestamp_at,
    frame,
    collect_sorted_rows,
    run_sql,
    collect_sql_rows,
)

CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)

# Falls in the middle of the date range covered by the edge-case tables.
EARLY_CUTOFF = date(2025, 3, 11)


@pytest.fixture
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.1")


@pytest.fixture
def history(spark, data_dir):
    return read_table(spark, data_dir, "ad_history")


@pytest.fixture
def two_futures(spark, awkward_dir):
    """Return the full history and a copy that is identical before EARLY_CUTOFF but omits some later rows."""
    history = read_table(spark, awkward_dir, "ad_history")
    is_before_cutoff = F.col("event_timestamp") < datetime(
        *EARLY_CUTOFF.timetuple()[:3], tzinfo=UTC
    )
    return history, history.where(
        is_before_cutoff
        | (F.length("user_id") > 1) & (F.col("event_type") == "impression")
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: pd.Series, scores) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_click_model_outperforms_training_click_rate_baseline(
    spark, history, data_dir, tmp_path
):
    result = predict_clicks(history, str(tmp_path))
    examples = collect_sql_rows(
        load_sibling_sql(predict_clicks, "click_labels"), data_dir
    )
    assert collect_sorted_rows(result.drop("probability")) == [
        row for row in examples if row[2] >= CUTOFF
    ]
    baseline_ctr = np.mean(
        [clicked for _, _, shown_at, clicked in examples if shown_at < CUTOFF]
    )
    scored = to_pandas(result)
    metrics = {
        metric.__name__: metric(scored.clicked, scored.probability)
        for metric in (auc, log_loss)
    }
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert metrics["auc"] >= 0.6 and metrics["log_loss"] < log_loss(
        scored.clicked, baseline_ctr
    )
    assert dict(
        collect_sorted_rows(Table(spark, f"{tmp_path}/measures", METRICS_SCHEMA).read())
    ) == pytest.approx(metrics, abs=1e-3)


def test_click_model_has_no_future_data_leakage(two_futures, tmp_path):
    full, filtered = (
        {
            row[:3]: row[4]
            for row in collect_sorted_rows(
                predict_clicks(history, f"{tmp_path}/{i}", EARLY_CUTOFF)
            )
        }
        for i, history in enumerate(two_futures)
    )
    assert filtered and filtered == pytest.approx({key: full[key] for key in filtered})


def test_streaming_scores_meet_auc_threshold_and_match_conversion_rate(spark, data_dir):
    labels = run_sql(
        load_sibling_sql(stream_conversion_scoring, "conversion_labels"), data_dir
    ).to_pandas()
    scored = to_pandas(stream_conversion_scoring(spark, data_dir).orderBy("seq"))
    assert scored.seq.tolist() == labels.seq.tolist()
    assert auc(labels.converted, scored.probability) >= 0.6
    assert scored.probability.mean() == pytest.approx(labels.converted.mean(), abs=0.05)


def test_churn_model_meets_auc_threshold(history, data_dir, tmp_path):
    result = predict_churn(history, str(tmp_path))
    sql = load_sibling_sql(predict_churn, "churn_labels")
    assert collect_sorted_rows(result.drop("probability")) == collect_sql_rows(
        sql, data_dir
    )
    scored = to_pandas(result)
    assert auc(scored.churned, scored.probability) >= 0.68
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numFeatures == len(
        FEATURES
    )


def test_churn_model_has_no_future_data_leakage(two_futures, tmp_path):
    full, filtered = (
        collect_sorted_rows(predict_churn(history, f"{tmp_path}/{i}", EARLY_CUTOFF))
        for i, history in enumerate(two_futures)
    )
    assert [row[2] for row in full] != [row[2] for row in filtered]
    assert [row[3] for row in full] == pytest.approx([row[3] for row in filtered])


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, data_dir):
    sql = load_sibling_sql(recommend, "chosen_products")
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_holdout in collect_sql_rows(sql, data_dir):
        (holdout if is_holdout else train)[user].add(product)
    popularity = Counter(product for products in train.values() for product in products)
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    for user, *entry in collect_sorted_rows(product_recommendations(spark, data_dir)):
        recommendations[user].append(entry)

    assert recommendations.keys() == train.keys()
    hits = popularity_hits = 0
    for user, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & popularity.keys() - train[user]) == 10
        hits += not holdout[user].isdisjoint(products)
        popularity_hits += not holdout[user].isdisjoint(
            [p for p in popular_products if p not in train[user]][:10]
        )
    assert hits > 1.1 * popularity_hits


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    products_by_user = {"all": "ABCD", "most": "ABC", "one": "D"}
    rows = [
        (user, "click", product, timestamp_at(), 0.1)
        for user, products in products_by_user.items()
        for product in products
    ]
    actual = recommend(frame(spark, rows, HISTORY_SCHEMA)).select(
        "user_id", "product_id"
    )
    assert collect_sorted_rows(actual) == [
        ("most", "D"),
        ("one", "A"),
        ("one", "B"),
        ("one", "C"),
    ]


def test_segmentation_converges_with_low_within_cluster_variance(
    history, data_dir, tmp_path
):
    result = segment_users(history, f"{tmp_path}/model")
    sql = load_sibling_sql(segment_users, "activity_counts")
    assert collect_sorted_rows(result.drop("segment")) == collect_sql_rows(
        sql, data_dir
    )
    users = to_pandas(result)
    points = np.log1p(users[COUNT_COLUMNS].to_numpy(float))
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(users)), users.segment]
    assert squared_errors.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (squared_errors == squared_distances.min(axis=1)).mean() >= 0.95
    assert len(KMeansModel.load(f"{tmp_path}/model").clusterCenters()) == 5


@pytest.mark.parametrize("points", [2, 5])
def test_assigns_one_segment_per_point_with_few_distinct_points(
    spark, tmp_path, points
):
    rows = [
        (f"user_{user}", "click", "A", None, 0.1)
        for user in range(20)
        for _ in range(user % points + 1)
    ]
    users = segment_users(frame(spark, rows, HISTORY_SCHEMA), f"{tmp_path}/model")
    assert [
        segment
        for segment, _ in collect_sorted_rows(
            users.select("segment", "clicks").distinct()
        )
    ] == list(range(points))


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    result = traffic_forecast(spark, data_dir)
    sql = load_sibling_sql(traffic_forecast, "actual_traffic")
    assert collect_sorted_rows(result.drop("forecast")) == collect_sql_rows(
        sql, data_dir
    )
    traffic = to_pandas(result)
    assert (traffic.forecast >= 0).all()
    assert (traffic.forecast - traffic.actual).abs().sum() <= 0.95 * (
        traffic.last_week - traffic.actual
    ).abs().sum()


def test_forecast_has_no_future_data_leakage(two_futures):
    full, filtered = (
        collect_sorted_rows(forecast_traffic(history, EARLY_CUTOFF).drop("actual"))
        for history in two_futures
    )
    assert full and full == filtered


def test_synthetic_bots_score_higher_than_all_human_users(spark, tmp_path):
    # Synthetic traffic: humans browse in the evening and sometimes click; one bot clicks in a burst and another crawls all day.
    rng = random.Random(3)
    rows = [
        ("untimed", "click", None, None, None),
        (None, "click", "A", timestamp_at(), 1.0),
    ]
    for user in range(200):
        for day in rng.sample(range(28), rng.randint(1, 10)):
            second = rng.gauss(19 * 3600, 2 * 3600)
            for _ in range(rng.randint(1, 8)):
                second += rng.expovariate(1 / 90)
                rows.append(
                    (
                        f"user_{user}",
                        "impression",
                        "A",
                        timestamp_at(second, days=day),
                        0.0,
                    )
                )
                if rng.random() < 0.15:
                    rows.append(
                        (
                            f"user_{user}",
                            "click",
                            "A",
                            timestamp_at(second + rng.uniform(2, 40), days=day),
                            0.5,
                        )
                    )
    rows += [
        ("clicker", "click", "A", timestamp_at(second + rng.random()), 0.5)
        for second in range(60)
    ]
    rows += [
        ("crawler", "impression", "A", timestamp_at(minutes=minute), 0.0)
        for minute in range(0, 3000, 10)
    ]
    scores = to_pandas(
        bot_scores(spark, write_tables(tmp_path, {"ad_history": rows}))
    ).set_index("user_id")
    assert len(scores) == 203 and scores.score.between(0, 1).all()
    assert set(scores.index[scores.score > 0.75]) == {"clicker", "crawler"}
    assert scores.main_signal["crawler"] == "regularity"
    assert scores.score.median() < 0.1
