"""Detect rings of users who repeatedly click the same product in the same second.

A *slot* is a (product, second) pair, and two users are *linked* if they share enough slots. A self-join on the slot key
would be quadratic in the number of users in a hot slot, so links are found in three steps, all of them exact.

1. Filter out single-user slots and users with too few remaining slots, since neither can contribute to a link.
2. Collapse users with identical slot sets, such as synchronized bots, into one node weighted by its user count.
3. Choose the cheaper of two join strategies per node. *Probing* joins on the slot key and suits low-traffic slots.
   For hot slots, joining on *signatures* (pairs of slots) matches only nodes that share both slots. In a real ring
   most nodes share both, so the signature join's candidate pairs are counted before a strategy is chosen.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.operators.components import symmetrize_edges, with_components
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.schemas import CLICK
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

MIN_SHARED_SLOTS = 3

# Nodes with more slots always use probing, which bounds the per-row slot array used to generate signatures.
MAX_SIGNING_SLOTS = 4096

# Target nodes per salt bucket (tile) in the signature join, so that a large ring is spread across many tasks.
TILE_NODES = 1024

_SLOT_KEY = ["product_id", "second"]
_SIGNATURE_KEY = ["first", "later"]


def find_rings(history: DataFrame, min_shared: int = MIN_SHARED_SLOTS) -> DataFrame:
    """Return each linked user with their ring ID (the ring's minimum user ID), ring size and own link count."""
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, not {min_shared}")
    visits = _get_shared_slot_visits(history)
    user_patterns = _compute_slot_patterns(visits, min_shared)
    by_pattern = user_patterns.groupBy("pattern", "probe_cost")
    nodes = materialize(
        by_pattern.agg(F.min("user_id").alias("node"), F.count("*").alias("twins"))
    )
    node_visits = lookup_join(
        visits.withColumnRenamed("user_id", "node"), nodes.drop("twins"), ["node"]
    )
    signatures = _find_shared_signatures(
        node_visits.filter(_is_signature_candidate()), min_shared
    )
    signature_nodes = _select_signature_nodes(nodes, signatures)
    flagged_visits = lookup_join(
        node_visits.select("node", *_SLOT_KEY), signature_nodes, ["node"], "left"
    ).fillna(False, "signs")
    selected_signatures = lookup_join(
        signatures, signature_nodes, ["node"], "left_semi"
    )
    links = materialize(
        union_by_name(
            _find_links_by_probing(flagged_visits, min_shared),
            _signed_links(selected_signatures, min_shared),
        )
    )

    weighted_edges = lookup_join(
        symmetrize_edges(links),
        nodes.select(F.col("node").alias("other"), "twins"),
        ["other"],
    )
    neighbour_counts = weighted_edges.groupBy(F.col("one").alias("node")).agg(
        F.sum("twins").alias("neighbours")
    )
    link_count = F.col("twins") - 1 + F.coalesce("neighbours", F.lit(0))
    linked_nodes = (
        nodes.join(neighbour_counts, "node", "left")
        .withColumn("links", link_count)
        .filter(F.col("links") > 0)
    )
    node_components = with_components(linked_nodes, "node", links)
    rings = node_components.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.sum("twins").alias("ring_size")
    )
    members = lookup_join(
        user_patterns.drop("probe_cost"),
        lookup_join(node_components, rings, ["component"]),
        ["pattern"],
    )
    return members.select("user_id", "ring_id", "ring_size", "links")


def _get_shared_slot_visits(history: DataFrame) -> DataFrame:
    """Return distinct (user, slot) clicks for slots whose user count (``crowd``) is at least two."""
    clicks = with_event_time(history, *USER_PRODUCT).filter(is_event_type(CLICK))
    visits = clicks.select(
        *USER_PRODUCT, floor_div(F.col("at"), clock.SECOND).alias("second")
    ).distinct()
    shared_slots = (
        visits.groupBy(*_SLOT_KEY)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return materialize(lookup_join(visits, shared_slots, _SLOT_KEY))


def _compute_slot_patterns(visits: DataFrame, min_shared: int) -> DataFrame:
    """Hash each user's slot set into a 128-bit ``pattern`` and count the candidate pairs that probing would produce."""
    slot_count = F.count("*")
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), *_SLOT_KEY)).alias(half)
        for half in ("low", "high")
    )
    pattern = F.struct(slot_count.alias("slots"), *hash_halves)
    user_patterns = visits.groupBy("user_id").agg(
        pattern.alias("pattern"), F.sum(F.col("crowd") - 1).alias("probe_cost")
    )
    return user_patterns.filter(F.col("pattern.slots") >= min_shared)


def _is_signature_candidate() -> Column:
    """Return whether a node is within the slot limit and its estimated signature count is below its probe cost."""
    slot_count = F.col("pattern.slots")
    return (slot_count <= MAX_SIGNING_SLOTS) & (
        F.pow(slot_count, 2) / 2 < F.col("probe_cost")
    )


def _select_signature_nodes(nodes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Select the nodes for which the signature join produces fewer candidate pairs than probing."""
    candidate_counts = signatures.groupBy("node").agg(
        F.sum(F.col("count") - 1).alias("meetings")
    )
    costs = nodes.filter(_is_signature_candidate()).join(
        candidate_counts, "node", "left"
    )
    signature_nodes = costs.filter(
        F.coalesce("meetings", F.lit(0)) < F.col("probe_cost")
    )
    return materialize(signature_nodes.select("node", F.lit(True).alias("signs")))


def _find_links_by_probing(visits: DataFrame, min_shared: int) -> DataFrame:
    """Return the distinct links in which at least one node uses probing."""
    probes = visits.filter(~F.col("signs")).select(
        *_SLOT_KEY, F.col("node").alias("one")
    )
    candidate_pairs = lookup_join(
        visits.withColumnRenamed("node", "other"), probes, _SLOT_KEY
    )
    pair_counts = (
        candidate_pairs.filter(F.col("signs") | (F.col("one") < F.col("other")))
        .groupBy("one", "other")
        .count()
    )
    return pair_counts.filter(F.col("count") >= min_shared).drop("count")


def _find_shared_signatures(visits: DataFrame, min_shared: int) -> DataFrame:
    """Return each node's shared (``first``, ``later``) slot pairs, with the ``count`` of nodes that have each pair.

    Slots are sorted by ascending user count. The first slot two linked nodes share has at least ``min_shared - 1`` more
    after it, so a signature never starts with one of a node's hottest slots (prefix filtering; Chaudhuri et al., 2006).
    """
    sorted_slots = F.sort_array(F.collect_list(F.struct("crowd", *_SLOT_KEY))).alias(
        "slots"
    )
    slots = F.col("slots")
    signatures = materialize(
        visits.groupBy("node")
        .agg(sorted_slots)
        .select(
            "*",
            F.posexplode(F.slice(slots, 1, F.size(slots) - min_shared + 1)).alias(
                "index", "first"
            ),
        )
        .select(
            "node",
            "first",
            F.explode(F.slice(slots, F.col("index") + 2, F.size(slots))).alias("later"),
        )
    )
    shared_signatures = (
        signatures.groupBy(*_SIGNATURE_KEY).count().filter(F.col("count") > 1)
    )
    return materialize(lookup_join(signatures, shared_signatures, _SIGNATURE_KEY))


def _signed_links(members: DataFrame, min_shared: int) -> DataFrame:
    """Return the distinct links between signature nodes, using a salted self-join on the signature key."""
    num_salts = F.ceil(F.col("count") / TILE_NODES)
    salted = members.select(
        *_SIGNATURE_KEY,
        F.col("node").alias("one"),
        F.pmod(F.xxhash64("node"), num_salts).alias("tile"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = members.select(
        *_SIGNATURE_KEY, F.col("node").alias("other"), all_salts.alias("tile")
    )
    candidate_pairs = salted.join(replicated, [*_SIGNATURE_KEY, "tile"]).filter(
        F.col("one") < F.col("other")
    )
    pair_counts = candidate_pairs.groupBy("one", "other").agg(
        F.count_distinct("later").alias("later_slots")
    )
    return pair_counts.filter(F.col("later_slots") >= min_shared - 1).drop(
        "later_slots"
    )


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings in ``ad_history``: connected components of users linked by three or more shared slots."""
    return find_rings(read_table(spark, data_dir, "ad_history"))
