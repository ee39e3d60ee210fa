"""Product affinity: audience overlap and association rules for products clicked by the same users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.activity import get_click_edges
from adtrail.operators.columns import with_column_no_pushdown
from adtrail.operators.cooccurrence import shared_users
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

# An itemset is frequent if it appears in at least 1 in SUPPORT_ONE_IN baskets and in at least MIN_SUPPORT baskets.
SUPPORT_ONE_IN = 200
MIN_SUPPORT = 3

# A rule is reported if its confidence is at least 1 / CONFIDENCE_ONE_IN.
CONFIDENCE_ONE_IN = 5


def _count_audience_sizes(edges: DataFrame, min_users: int) -> DataFrame:
    return (
        edges.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= min_users)
    )


def compute_audience_overlap(history: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return product pairs with at least ``min_shared`` clicking users in common, with audience sizes and Jaccard index."""
    edges = materialize(get_click_edges(history))
    audiences = _count_audience_sizes(edges, min_shared)
    pairs = shared_users(
        lookup_join(edges, audiences, ["product_id"], "left_semi"), min_shared
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            audiences.toDF(f"product_{side}", f"users_{side}"),
            [f"product_{side}"],
        )
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    jaccard = (F.col("shared_users") / union_size).alias("jaccard")
    return pairs.select(
        "product_a", "product_b", "users_a", "users_b", "shared_users", jaccard
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of products in the ad history, count the users who clicked both."""
    return compute_audience_overlap(read_table(spark, data_dir, "ad_history"))


def mine_association_rules(
    history: DataFrame,
    support_one_in: int = SUPPORT_ONE_IN,
    confidence_one_in: int = CONFIDENCE_ONE_IN,
) -> DataFrame:
    """Mine rules with one or two antecedent products and one consequent. A basket is a user's clicked products.

    Itemsets are built level by level as in Apriori (Agrawal and Srikant, 1994). Only frequent products are considered.
    Their number is at most ``support_one_in`` times the mean basket size, which bounds every collected array.
    """
    edges = materialize(get_click_edges(history))
    num_baskets = edges.select("user_id").distinct().count()
    min_support = max(MIN_SUPPORT, -(-num_baskets // support_one_in))
    frequent_products = materialize(_count_audience_sizes(edges, min_support))
    edges = lookup_join(edges, frequent_products, ["product_id"], "left_semi")
    frequent_pairs = materialize(shared_users(edges, min_support))

    single_itemsets = frequent_products.select(
        F.array("product_id").alias("products"), F.col("users").alias("baskets")
    )
    pair_itemsets = frequent_pairs.select(
        F.array("product_a", "product_b").alias("products"),
        F.col("shared_users").alias("baskets"),
    )
    triple_itemsets = _count_candidate_triples(edges, frequent_pairs).filter(
        F.col("baskets") >= min_support
    )
    rules = union_by_name(pair_itemsets, triple_itemsets).withColumn(
        "consequent", F.explode("products")
    )
    rules = rules.withColumn(
        "antecedent", F.array_remove("products", F.col("consequent"))
    )
    rules = lookup_join(
        rules,
        union_by_name(single_itemsets, pair_itemsets).toDF("antecedent", "applies_to"),
        ["antecedent"],
    )
    rules = lookup_join(
        rules, frequent_products.toDF("consequent", "audience"), ["consequent"]
    )
    confidence = F.col("baskets") / F.col("applies_to")
    return rules.filter(
        F.col("baskets") * confidence_one_in >= F.col("applies_to")
    ).select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("audience")).alias("lift"),
    )


def _count_candidate_triples(edges: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Count baskets for each triple whose three pairs are all frequent. No other triples are generated."""
    extensions = frequent_pairs.groupBy("product_a").agg(
        F.collect_list("product_b").alias("followers")
    )
    baskets = (
        edges.groupBy("user_id")
        .agg(F.collect_list("product_id").alias("rest"))
        .select("rest")
    )
    for item_col, min_remaining in (("first", 3), ("second", 2)):
        exploded = baskets.filter(F.size("rest") >= min_remaining).withColumn(
            item_col, F.explode("rest")
        )
        baskets = lookup_join(
            exploded, extensions.withColumnRenamed("product_a", item_col), [item_col]
        )
        baskets = with_column_no_pushdown(
            baskets, "rest", F.array_intersect("followers", "rest")
        ).drop("followers")
    counts = (
        baskets.withColumn("third", F.explode("rest"))
        .groupBy("first", "second", "third")
        .count()
    )
    return counts.select(
        F.array("first", "second", "third").alias("products"),
        F.col("count").alias("baskets"),
    )


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules among the clicked products in the ad history."""
    return mine_association_rules(read_table(spark, data_dir, "ad_history"))
