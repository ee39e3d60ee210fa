"""Approximate nearest-neighbour search for users who clicked similar sets of products.

Users with identical product sets are matched by a hash of the set. Distinct sets are compared using an LSH forest of
MinHash signatures (Bawa, Condie and Ganesan, 2005). Each tree randomly permutes the products, and a set's signature
lists its products in that order. Sorting the signatures splits large buckets by increasingly long prefixes, placing
each set next to those with the longest common prefix. Each set thus has two candidates per tree and is itself a
candidate, so the work is linear regardless of bucket skew. The neighbour is selected by exact Jaccard index over all
products.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import uniform
from adtrail.operators.activity import get_click_edges
from adtrail.operators.joins import lookup_join
from adtrail.operators.ranking import top_n_per_group
from adtrail.operators.timeline import Frame, Timeline, running_max
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

MIN_PRODUCTS = 3
NUM_TREES = 32

# Sets with similarity 0.5 collide at this length in about 1 in 4,000 trees, so longer signatures would not help.
SIGNATURE_LENGTH = 12


def find_nearest_neighbours(
    history: DataFrame, min_products: int = MIN_PRODUCTS, num_trees: int = NUM_TREES
) -> DataFrame:
    """Return the best neighbour found and its Jaccard index for each user with at least ``min_products`` clicked products."""
    edges = materialize(get_click_edges(history))
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), "product_id")).alias(part)
        for part in ("low", "high")
    )
    users = edges.groupBy("user_id").agg(
        F.count("*").alias("products"), F.struct(*hash_parts).alias("whole_set")
    )
    users = materialize(users.filter(F.col("products") >= min_products))
    distinct_sets = users.groupBy("whole_set", "products").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )

    set_items = materialize(
        lookup_join(
            edges,
            distinct_sets.select(F.col("first").alias("user_id"), "products"),
            ["user_id"],
        )
    )
    best_matches = _select_best_matches(
        _find_candidate_pairs(set_items, num_trees), set_items
    )
    joined = lookup_join(users, distinct_sets.drop("products"), ["whole_set"]).join(
        best_matches, "user_id", "left"
    )
    exact_match = F.nullif(
        F.coalesce(F.nullif("first", "user_id"), "last"), F.col("user_id")
    )
    similarity = (
        F.when(exact_match.isNotNull(), 1.0)
        .otherwise(F.col("similarity"))
        .alias("similarity")
    )
    return joined.select(
        "user_id",
        "products",
        F.coalesce(exact_match, "neighbour").alias("neighbour"),
        similarity,
    )


def _find_candidate_pairs(set_items: DataFrame, num_trees: int) -> DataFrame:
    """Return the distinct (``smaller``, ``larger``) pairs of sets that are adjacent in at least one tree."""
    # Products unique to one set cannot add to an overlap. Rare products are weighted to rank first, as a stronger signal.
    shared_products = materialize(
        set_items.groupBy("product_id").count().filter(F.col("count") > 1)
    )
    idf_weight = F.log1p(
        (shared_products.agg(F.max("count")).first()[0] or 1) / F.col("count")
    )
    tree_items = lookup_join(set_items, shared_products, ["product_id"]).withColumn(
        "tree", F.explode(F.lit(list(range(num_trees))))
    )
    weighted_hash = (
        1 - F.pow(uniform(F.col("tree"), F.col("product_id")), 1 / idf_weight)
    ) * (2**40 - 1)
    tree_items = tree_items.select(
        "tree", "user_id", "products", weighted_hash.cast("bigint").alias("place")
    )

    signature = F.array_join(
        F.sort_array(F.collect_list(F.lpad(F.hex("place"), 10, "0"))), ""
    ).alias("signature")
    min_hashes = top_n_per_group(
        tree_items, ["tree", "user_id"], ["place"], SIGNATURE_LENGTH
    )
    signatures = materialize(
        min_hashes.groupBy("tree", "user_id", "products").agg(
            F.min("place").alias("root"), signature
        )
    )
    # The tiebreaker varies by tree, so sets with equal signatures get different candidates in each tree.
    signatures = signatures.withColumn("turn", F.xxhash64("tree", "user_id"))
    order_by = ["signature", "turn"]
    set_key = F.struct("products", "user_id")
    previous = running_max(F.struct(*order_by, set_key.alias("own")), Frame.BEFORE)
    paired = (
        Timeline(signatures, ["tree", "root"], order_by)
        .running(signatures, previous=previous)
        .filter("previous IS NOT NULL")
    )
    pair_cols = F.least(set_key, "previous.own").alias("smaller"), F.greatest(
        set_key, "previous.own"
    ).alias("larger")
    return paired.select(*pair_cols).distinct()


def _select_best_matches(pairs: DataFrame, set_items: DataFrame) -> DataFrame:
    """Select each set's most similar candidate. Only the smaller set's products are looked up in the larger set."""
    keyed_items = set_items.select(
        F.struct("products", "user_id").alias("smaller"), "product_id"
    )
    probes = lookup_join(keyed_items, pairs, ["smaller"])
    common_items = lookup_join(
        probes,
        keyed_items.withColumnRenamed("smaller", "larger"),
        ["larger", "product_id"],
        "left_semi",
    )
    similarity = F.col("count") / (
        F.col("smaller.products") + F.col("larger.products") - F.col("count")
    )
    directed_pairs = (
        F.struct(
            F.col(f"{source}.user_id"), F.col(f"{target}.user_id").alias("neighbour")
        )
        for source, target in (("smaller", "larger"), ("larger", "smaller"))
    )
    overlaps = common_items.groupBy("smaller", "larger").count()
    scored_pairs = overlaps.select(
        F.inline(F.array(*directed_pairs)), similarity.alias("similarity")
    )
    return top_n_per_group(
        scored_pairs, ["user_id"], [F.desc("similarity"), "neighbour"], 1
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a lookalike for each user in the ad history who clicked at least three products."""
    return find_nearest_neighbours(read_table(spark, data_dir, "ad_history"))
