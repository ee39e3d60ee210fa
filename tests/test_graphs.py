"""Compare connected components, co-occurrence, click rings and lookalikes with brute-force results on edge cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from adtrail.operators import cooccurrence
from adtrail.operators.components import with_components
from adtrail.plans.audiences import lookalikes
from adtrail.plans.fraud import rings
from adtrail.schemas import HISTORY_SCHEMA
from tests.support import timestamp_at, frame, collect_sorted_rows


def reference_components(nodes, edges) -> dict[str, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_components_of_chain_star_and_isolated_nodes(spark):
    nodes = [f"n{i}" for i in range(120)]
    edges = [
        *pairwise(nodes[:70]),
        *((nodes[70], leaf) for leaf in nodes[71:110]),
        (nodes[110], nodes[111]),
    ]
    nodes_df = frame(spark, [(node,) for node in nodes], "node string")
    edges_df = frame(spark, edges, "one string, other string")
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        with_components(nodes_df, "node", edges_df)
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == set(
        reference_components(nodes, edges).values()
    )


@pytest.mark.parametrize(("min_shared", "tile_width"), [(1, 100), (1, 4), (2, 4)])
def test_shared_users_with_and_without_tiling(
    spark, monkeypatch, min_shared, tile_width
):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 50)
    rng = random.Random(4)
    products = ["", "é", "🙂", "ｚ", *(f"P{i}" for i in range(26))]
    baskets = {
        f"u{user}": rng.sample(products, rng.choice([1, 2, 3, 5, 12]))
        for user in range(40)
    }
    baskets["widest"] = products
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    edges = [(user, product) for user, basket in baskets.items() for product in basket]
    actual = cooccurrence.shared_users(
        frame(spark, edges, "user_id string, product_id string"), min_shared, tile_width
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def test_rings_with_hot_slots_identical_users_and_high_activity_user(
    spark, monkeypatch
):
    monkeypatch.setattr(rings, "TILE_NODES", 3)
    monkeypatch.setattr(rings, "MAX_SIGNING_SLOTS", 8)
    rng = random.Random(6)
    slots = {
        f"user_{n}": {*rng.sample(range(4), 2), *rng.sample(range(10, 300), 2)}
        for n in range(120)
    }
    slots |= {f"bot_{n}": {500, 501, 502} for n in range(5)} | {"": {500, 501, 502, 0}}
    slots |= {
        "everywhere": set(range(1, 80)),
        "quiet": {600, 601, 602},
        "follower": {600, 601, 602, 1},
    }
    clicks = [
        (user, "click", "A", timestamp_at(slot + rng.random() * 0.9), 0.1)
        for user in slots
        for slot in slots[user]
    ]
    clicks += clicks[:50] + [
        (None, "click", "A", timestamp_at(slot), 0.1) for slot in (500, 501, 502)
    ]

    edges = [
        (src, dst)
        for src, dst in combinations(slots, 2)
        if len(slots[src] & slots[dst]) >= 3
    ]
    degrees = Counter(user for edge in edges for user in edge)
    expected = [
        (user, min(ring), len(ring), degrees[user])
        for user, ring in reference_components(degrees, edges).items()
    ]
    assert collect_sorted_rows(
        rings.find_rings(frame(spark, clicks, HISTORY_SCHEMA))
    ) == sorted(expected)


def test_dense_ring_is_detected_by_probing_alone(spark, monkeypatch):
    signed_links_spy = Mock(wraps=rings._signed_links)
    rng = random.Random(0)
    monkeypatch.setattr(rings, "_signed_links", signed_links_spy)
    clicks = [
        (f"bot_{n}", "click", "A", timestamp_at(slot), 0.1)
        for n in range(200)
        for slot in rng.sample(range(80), 72)
    ]
    assert {
        row[1:]
        for row in collect_sorted_rows(
            rings.find_rings(frame(spark, clicks, HISTORY_SCHEMA))
        )
    } == {("bot_0", 200, 199)}
    assert signed_links_spy.call_args.args[0].isEmpty()


def test_matches_identical_and_near_identical_product_sets_among_smaller_sets(spark):
    rng = random.Random(0)
    baskets = {f"twin_{n}": set(range(20)) for n in range(50)} | {
        f"near_{n}": {*range(20), 20 + n} for n in range(50)
    }
    baskets |= {f"small_{n}": set(rng.sample(range(20), 14)) for n in range(100)}
    clicks = [
        (user, "click", f"P{product}", None, 0.1)
        for user, products in baskets.items()
        for product in products
    ]
    misses = 0
    for user, _, neighbour, similarity in collect_sorted_rows(
        lookalikes.find_nearest_neighbours(frame(spark, clicks, HISTORY_SCHEMA))
    ):
        jaccard = {
            other: len(baskets[user] & baskets[other])
            / len(baskets[user] | baskets[other])
            for other in baskets.keys() - {user}
        }
        assert similarity == jaccard[neighbour]
        misses += similarity < 0.8 * max(jaccard.values())
    assert misses <= 5


def test_similarity_is_exact_for_users_with_many_products(spark):
    basket_size = 768
    baskets = {
        "wide": range(basket_size),
        "twin": range(10, basket_size + 10),
        "far": range(basket_size - 50, 2 * basket_size),
    }
    baskets["alone"] = range(-3, 0)
    clicks = [
        (user, "click", f"P{product}", None, 0.1)
        for user, products in baskets.items()
        for product in products
    ]
    actual = {
        user: rest
        for user, *rest in collect_sorted_rows(
            lookalikes.find_nearest_neighbours(frame(spark, clicks, HISTORY_SCHEMA))
        )
    }
    assert actual["wide"] == [
        basket_size,
        "twin",
        (basket_size - 10) / (basket_size + 10),
    ]
    assert actual["alone"] == [3, None, None]
