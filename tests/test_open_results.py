"""Validate queries with no SQL equivalent (sketches, samples and models) against exact results and held-out data."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.plans.audiences.lookalikes import similar_users
from adtrail.plans.audiences.panel import in_panel, user_panel_sample
from adtrail.plans.journeys import markov
from adtrail.plans.messages.publishing import generate_load_events, publish_events
from adtrail.plans.profiles.export import export_profiles
from adtrail.plans.profiles.lookups import recent_events_per_user
from adtrail.plans.profiles.screening import (
    known_user_filter,
    screen_requests,
    write_user_filter,
)
from adtrail.plans.reports.products import approx_revenue_quantiles
from adtrail.plans.reports.reach import approx_reach, approx_rolling_reach
from adtrail.sources.generator import generate_ad_events
from adtrail.sql import load_sibling_sql, get_query_sql
from tests.support import (
    timestamp_at,
    frame,
    history_rows,
    collect_sorted_rows,
    run_sql,
    collect_sql_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_tables, awkward_dir) -> str:
    return str(sample_tables / "sf0.01") if request.param == "sample" else awkward_dir


def assert_close_counts(estimates: list[int], exact_counts: list[int]) -> None:
    errors = [
        (abs(estimate - exact), exact)
        for estimate, exact in zip(estimates, exact_counts, strict=True)
    ]
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(5, 0.15 * exact) for error, exact in errors)


def clicked_products(data_dir: str) -> dict[str, set[str]]:
    products_by_user = defaultdict(set)
    for user, event_type, product, *_ in history_rows(data_dir):
        if event_type == "click" and None not in (user, product):
            products_by_user[user].add(product)
    return dict(products_by_user)


def test_published_events_round_trip_in_bounded_batches(spark, data_dir):
    messages = collect_sorted_rows(publish_events(spark, data_dir))
    sql = load_sibling_sql(publish_events, "published_fields")
    assert [(seq, *fields) for seq, _, _, *fields in messages] == collect_sql_rows(
        sql, data_dir
    )
    sizes_by_batch = defaultdict(list)
    for _, batch_id, size, *_ in messages:
        sizes_by_batch[batch_id].append(size)
    assert all(
        len(sizes) <= 100 and sum(sizes) <= 10_240 for sizes in sizes_by_batch.values()
    )
    assert len(sizes_by_batch) < len(messages) / 40


def test_exported_profiles_contain_recent_events_per_user(spark, data_dir):
    expected_pages = defaultdict(list)
    for user, _, *record in collect_sorted_rows(
        run_sql(get_query_sql(recent_events_per_user), data_dir)
    ):
        expected_pages[user].append(tuple(record))
    exported = collect_sorted_rows(export_profiles(spark, data_dir))
    assert {user: page for user, _, _, page in exported} == expected_pages
    for user, count, body, page in exported:
        field_names = ["row_key", *schemas.EVENT_QUALIFIERS]
        events = [
            [pair for pair in zip(field_names, record) if pair[1] is not None]
            for record in page
        ]
        assert count == len(page)
        assert json.loads(body, object_pairs_hook=list) == [
            ("user_id", user),
            ("event_count", count),
            ("recent_events", events),
        ]


def test_generated_events_match_producer_distribution(spark, sample_tables):
    events = (
        generate_load_events(spark, str(sample_tables / "sf0.01")).toArrow().to_pandas()
    )
    size = len(history_rows(sample_tables / "sf0.01"))
    assert events.seq.tolist() == list(range(size))
    assert (events.event_timestamp == 1_700_000_000 + events.seq / 20).all()
    uuid4_pattern = re.compile(
        r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    )
    assert events.event_id.is_unique and all(
        map(uuid4_pattern.fullmatch, events.event_id)
    )
    distributions = {
        "event_type": {"impression": 0.8, "click": 0.15, "conversion": 0.05},
        "product_id": {f"PROD-{letter}": 0.2 for letter in "ABCDE"},
        "user_id": {f"user_{i}": 1 / 900 for i in range(100, 1000)},
    }
    for column, expected in distributions.items():
        counts = Counter(events[column])
        assert counts.keys() == expected.keys()
        assert all(
            abs(counts[value] - size * p) <= 6 * math.sqrt(size * p) + 5
            for value, p in expected.items()
        )
    click_revenue = events.revenue[events.event_type == "click"]
    assert (
        click_revenue.between(0.01, 1.5).all()
        and (click_revenue == click_revenue.round(4)).all()
    )
    assert click_revenue.mean() == pytest.approx(0.755, abs=0.03)
    assert (events.revenue[events.event_type != "click"] == 0).all()


def test_generated_events_depend_only_on_seed(spark):
    short = collect_sorted_rows(generate_ad_events(spark, 50, seed=7))
    long = collect_sorted_rows(generate_ad_events(spark, 500, seed=7))
    assert short == long[:50]
    assert short != collect_sorted_rows(generate_ad_events(spark, 50, seed=8))


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    sql = load_sibling_sql(approx_reach, "exact_reach")
    actual = collect_sorted_rows(approx_reach(spark, data_dir))
    expected = collect_sql_rows(sql, data_dir)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert_close_counts([row[3] for row in actual], [row[3] for row in expected])


def test_approx_rolling_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    sql = load_sibling_sql(approx_rolling_reach, "exact_rolling_reach")
    actual = collect_sorted_rows(approx_rolling_reach(spark, data_dir))
    expected = collect_sql_rows(sql, data_dir)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for column in (2, 3, 4):
        assert_close_counts(
            [row[column] for row in actual], [row[column] for row in expected]
        )


def test_revenue_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = load_sibling_sql(approx_revenue_quantiles, "sorted_click_revenues")
    actual = collect_sorted_rows(approx_revenue_quantiles(spark, data_dir))
    for (*exact_fields, p50, p90, p99), (product, values) in zip(
        actual, collect_sql_rows(sql, data_dir), strict=True
    ):
        assert exact_fields == [product, len(values), values[0], values[-1]]
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            rank = values.index(estimate)
            assert rank <= (quantile + 0.005) * len(values) + 1
            assert rank + values.count(estimate) >= (quantile - 0.005) * len(values) - 1


def test_user_filter_has_no_false_negatives(spark, data_dir):
    requests = collect_sql_rows(
        load_sibling_sql(known_user_filter, "known_requests"), data_dir
    )
    known_users = {user for _, user, is_known in requests if is_known}
    results = collect_sorted_rows(known_user_filter(spark, data_dir))
    assert [row[:2] for row in results] == [row[:2] for row in requests]
    assert all(
        passed is bool(user)
        for _, user, passed in results
        if not user or user in known_users
    )
    unknown_user_results = {
        user: passed for _, user, passed in results if user and user not in known_users
    }
    assert sum(unknown_user_results.values()) <= 0.02 * len(unknown_user_results) + 3


def test_user_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    users = spark.range(120_000).select(
        "id", F.concat(F.lit("user_"), "id").alias("user_id")
    )
    write_user_filter(users.where("id < 60000"), str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        <= 4 * 60_000
    )
    positive_counts = (
        screen_requests(users, str(tmp_path))
        .where("maybe_known")
        .groupBy(F.expr("id < 60000"))
        .count()
    )
    (_, false_positives), (_, true_positives) = collect_sorted_rows(positive_counts)
    assert true_positives == 60_000 and false_positives < 600


def test_panel_samples_ten_percent_of_users_with_all_their_events(spark, data_dir):
    users = collect_sorted_rows(user_panel_sample(spark, data_dir))
    sql = load_sibling_sql(user_panel_sample, "events_per_user")
    assert [row[:2] for row in users] == collect_sql_rows(sql, data_dir)
    assert all(
        sampled_count == event_count * is_sampled
        for _, event_count, is_sampled, sampled_count in users
    )
    panel_users = [(user,) for user, _, is_sampled, _ in users if is_sampled]
    assert abs(len(panel_users) - 0.1 * len(users)) <= 1.5 * math.sqrt(len(users)) + 1
    assert (
        collect_sorted_rows(
            frame(spark, [row[:1] for row in users], "user_id string").where(in_panel())
        )
        == panel_users
    )


def test_approx_nearest_neighbours_are_close_to_max_jaccard_similarity(spark, data_dir):
    product_sets = {
        user: products
        for user, products in clicked_products(data_dir).items()
        if len(products) >= 3
    }

    def jaccard(user_a: str, user_b: str) -> float:
        return len(product_sets[user_a] & product_sets[user_b]) / len(
            product_sets[user_a] | product_sets[user_b]
        )

    actual = collect_sorted_rows(similar_users(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (user, len(products)) for user, products in product_sets.items()
    )
    miss_flags = []
    for user, _, neighbour, similarity in actual:
        assert neighbour != user
        assert (
            similarity is None
            if neighbour is None
            else similarity == jaccard(user, neighbour) > 0
        )
        max_similarity = max(
            jaccard(user, candidate) for candidate in product_sets if candidate != user
        )
        if max_similarity >= 0.5:
            miss_flags.append((similarity or 0) < 0.8 * max_similarity)
    assert miss_flags and sum(miss_flags) <= 0.1 * len(miss_flags) + 1


def test_removal_effects_match_reference_simulation(spark, data_dir):
    events = {
        (user, time, event_type, product)
        for user, event_type, product, time, _ in history_rows(data_dir)
    }
    rows = sorted(
        row for row in events if None not in row and row[2] in ("click", "conversion")
    )
    clicks = Counter(
        product for _, _, event_type, product in rows if event_type == "click"
    )
    start, success, failure = 0, 1, 2
    states = {product: index for index, product in enumerate(clicks, 3)}
    transition_counts = np.zeros((len(states) + 3,) * 2)
    transition_counts[success, success] = transition_counts[failure, failure] = 1
    state_by_user = defaultdict(lambda: start)
    for user, _, event_type, product in rows:
        if event_type == "click":
            transition_counts[state_by_user[user], states[product]] += 1
            state_by_user[user] = states[product]
        elif user in state_by_user:
            transition_counts[state_by_user.pop(user), success] += 1
    np.add.at(transition_counts, (list(state_by_user.values()), failure), 1)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    top_products = sorted(clicks, key=lambda product: (-clicks[product], product))[:20]
    conversion_probs = np.zeros((len(transition_matrix), len(top_products) + 1))
    conversion_probs[success] = 1
    for _ in range(400):
        conversion_probs[
            [states[product] for product in top_products], range(len(top_products))
        ] = 0
        conversion_probs = transition_matrix @ conversion_probs
    effects = 1 - conversion_probs[start, :-1] / conversion_probs[start, -1]
    expected = [
        (product, clicks[product], pytest.approx(effect))
        for product, effect in sorted(zip(top_products, effects))
    ]
    assert collect_sorted_rows(markov.markov_attribution(spark, data_dir)) == expected


def test_skipping_single_click_products_preserves_removal_effects(spark):
    journeys = {
        "one": "AaxB$",
        "two": "Ay",
        "three": "zB$",
        "four": "uv$",
        "five": "w",
        "six": "$A",
    }
    rows = [
        (
            user,
            "conversion" if step == "$" else "click",
            step,
            timestamp_at(second),
            0.0,
        )
        for user, steps in journeys.items()
        for second, step in enumerate(steps)
    ]
    history = frame(spark, rows, schemas.HISTORY_SCHEMA)
    assert {
        target
        for _, target, _ in collect_sorted_rows(markov.count_transitions(history, 2))
    } == {None, *"ABau"}
    full_chain_effects = collect_sorted_rows(
        markov.compute_removal_effects(history, products=20)
    )[:2]
    expected = [
        (product, clicks, pytest.approx(effect))
        for product, clicks, effect in full_chain_effects
    ]
    assert (
        collect_sorted_rows(markov.compute_removal_effects(history, products=2))
        == expected
    )


def test_multi_block_chain_is_solved_iteratively(spark, monkeypatch):
    journeys = {"one": "AAB$", "two": "AC", "three": "B$", "four": "C$"}
    rows = [
        (
            user,
            "conversion" if step == "$" else "click",
            step,
            timestamp_at(second),
            0.0,
        )
        for user, steps in journeys.items()
        for second, step in enumerate(steps)
    ]
    monkeypatch.setattr(markov, "BLOCK_PRODUCTS", 1)
    actual = collect_sorted_rows(
        markov.compute_removal_effects(frame(spark, rows, schemas.HISTORY_SCHEMA))
    )
    assert actual == [
        ("A", 3, pytest.approx(1 / 2)),
        ("B", 2, pytest.approx(2 / 3)),
        ("C", 2, pytest.approx(1 / 3)),
    ]


def test_cross_block_cycles_converge_or_raise(spark, monkeypatch):
    journeys = ["ABCDA$", "DCBAC"] + ["A$", "B", "C", "D$"] * 30
    rows = [
        (
            f"user_{user}",
            "conversion" if step == "$" else "click",
            step,
            timestamp_at(second),
            0.0,
        )
        for user, steps in enumerate(journeys)
        for second, step in enumerate(steps)
    ]
    history = frame(spark, rows, schemas.HISTORY_SCHEMA)
    single_block_effects = [
        (*row[:2], pytest.approx(row[2], rel=1e-9))
        for row in collect_sorted_rows(markov.compute_removal_effects(history))
    ]
    monkeypatch.setattr(markov, "BLOCK_PRODUCTS", 1)
    assert (
        collect_sorted_rows(markov.compute_removal_effects(history))
        == single_block_effects
    )
    monkeypatch.setattr(markov, "MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        markov.compute_removal_effects(history)
