"""Item-based top-N product recommendations from user co-occurrence (Deshpande and Karypis, 2004)."""

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.measures import is_event_type
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.operators.cooccurrence import shared_users
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.loads import aggregate
from adtrail.operators.ranking import top_n_per_group
from adtrail.operators.timeline import Timeline, running_sum
from adtrail.plans.models.evaluation import DEFAULT_CUTOFF, day_start_micros
from adtrail.schemas import CLICK, CONVERSION
from adtrail.session import get_shuffle_partitions
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Table

NUM_RECOMMENDATIONS = 10

# The model holds all product pairs shared by two or more users. Weights are smoothed by adding this to the user count.
SMOOTHING_USERS = 10

MAX_BROADCAST_PAIRS = 1_000_000

# Models with at most this many products are sent to tasks as a dense matrix of up to 32 MB.
MAX_MATRIX_PRODUCTS = 2000

# Kept small so that popularity only ranks the products that the model doesn't score.
POPULARITY_WEIGHT = 1e-6

# Ranks are generated in blocks of this size, so that a user with many products doesn't produce an oversized row.
RANK_BLOCK_SIZE = 65_536

RECOMMENDATIONS_SCHEMA = "user_id string, position int, product_id string, score double"


def _compute_cooccurrence_weights(
    interactions: DataFrame, user_counts: DataFrame
) -> DataFrame:
    """Weight each product's co-occurring ``candidate``s by the smoothed share of its users who interacted with both."""
    pairs = shared_users(
        lookup_join(
            interactions,
            user_counts.filter(F.col("users") > 1),
            ["product_id"],
            "left_semi",
        ),
        2,
    )
    directions = (
        F.struct(F.col(source).alias("product_id"), F.col(target).alias("candidate"))
        for source, target in (("product_a", "product_b"), ("product_b", "product_a"))
    )
    directed_pairs = pairs.select(F.inline(F.array(*directions)), "shared_users")
    weight = (F.col("shared_users") / (F.col("users") + SMOOTHING_USERS)).alias(
        "weight"
    )
    return materialize(
        lookup_join(directed_pairs, user_counts, ["product_id"]).select(
            "product_id", "candidate", weight
        )
    )


def _get_top_candidates(
    interactions: DataFrame, pair_weights: DataFrame, length: int
) -> DataFrame:
    """Return each user's top ``length`` new candidates, scored by summing the weights from all the user's products.

    If the model is small enough to broadcast, aggregation and top-N selection run within each user's partition.
    """
    products = pair_weights.select("product_id").distinct()
    if 0 < products.count() <= MAX_MATRIX_PRODUCTS:
        return _get_top_candidates_by_matrix(
            interactions, pair_weights, products, length
        )
    self_pairs = pair_weights.select(
        "product_id", F.col("product_id").alias("candidate"), F.lit(True).alias("owned")
    )
    model = union_by_name(pair_weights, self_pairs.distinct())
    if pair_weights.count() <= MAX_BROADCAST_PAIRS:
        interactions = interactions.repartition(
            get_shuffle_partitions(interactions.sparkSession), "user_id"
        )
        model = F.broadcast(model)
    grouped = lookup_join(interactions, model, ["product_id"]).groupBy(
        "user_id", "candidate"
    )
    new_candidates = grouped.agg(
        F.sum("weight").alias("weight"), F.count("owned").alias("times_owned")
    ).filter("times_owned = 0")
    return top_n_per_group(
        new_candidates, ["user_id"], [F.desc("weight"), "candidate"], length
    )


def _get_top_candidates_by_matrix(
    interactions: DataFrame, pair_weights: DataFrame, products: DataFrame, length: int
) -> DataFrame:
    """Rank candidates by summing the matrix rows of each user's products, avoiding a row per user, product and candidate.

    Products are indexed in id order, which breaks ties. The Arrow UDF is nested so that executors don't
    need this package installed.
    """
    product_ids = products.toArrow()["product_id"].combine_chunks().sort()
    index_table = pa.table(
        {
            "product_id": product_ids,
            "number": np.arange(len(product_ids), dtype=np.int32),
        }
    )
    product_index = F.broadcast(interactions.sparkSession.createDataFrame(index_table))
    entries = pair_weights.join(product_index, "product_id").join(
        product_index.toDF("candidate", "column"), "candidate"
    )
    rows, columns, weights = (
        column.to_numpy()
        for column in entries.select("number", "column", "weight").toArrow()
    )
    matrix = np.zeros((len(product_ids), len(product_ids)))
    matrix[rows, columns] = weights

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            end_offsets = np.cumsum(pc.list_value_length(batch["owned"]).to_numpy())
            results = []
            for user_index, owned_indices in enumerate(
                np.split(batch["owned"].flatten().to_numpy(), end_offsets[:-1])
            ):
                scores = matrix[owned_indices].sum(axis=0)
                scores[owned_indices] = 0
                scored_indices = np.flatnonzero(scores)
                top_indices = scored_indices[
                    np.argsort(-scores[scored_indices], kind="stable")[:length]
                ]
                results.append(
                    (
                        np.full(len(top_indices), user_index),
                        top_indices,
                        scores[top_indices],
                    )
                )
            user_indices, candidate_indices, top_scores = map(
                np.concatenate, zip(*results)
            )
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"].take(user_indices),
                    "candidate": product_ids.take(candidate_indices),
                    "weight": top_scores,
                }
            )

    # Sum weights in row order, as the join-based path does, so that near ties get the same floating-point rounding.
    indexed = interactions.withColumn("place", F.monotonically_increasing_id()).join(
        product_index, "product_id"
    )
    ordered_indices = F.sort_array(F.collect_list(F.struct("place", "number")))[
        "number"
    ]
    user_products = aggregate(
        indexed, ["user_id"], ordered_indices.alias("owned"), like=interactions
    )
    return user_products.mapInArrow(
        score_batches, "user_id string, candidate string, weight double"
    )


def _get_popular_fallbacks(
    interactions: DataFrame, user_counts: DataFrame, length: int
) -> DataFrame:
    """For a user with k products, return the k + ``length`` most popular, so that at least ``length`` are new to them."""
    by_popularity = user_counts.withColumn("behind", -F.col("users"))
    ranked = Timeline(by_popularity, [], ["behind", "product_id"]).running(
        by_popularity, rank=running_sum(F.lit(1))
    )
    weight = (POPULARITY_WEIGHT / F.col("rank")).alias("weight")
    popular_products = ranked.select(
        "rank", F.col("product_id").alias("candidate"), weight
    )
    rank_limits = aggregate(
        interactions, ["user_id"], (F.count("*") + length).alias("last")
    )
    blocks = rank_limits.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "last", F.lit(RANK_BLOCK_SIZE)))
    )
    ranks = F.explode(
        F.sequence("first", F.least("last", F.col("first") + RANK_BLOCK_SIZE - 1))
    )
    return lookup_join(
        blocks.select("user_id", ranks.alias("rank")), popular_products, ["rank"]
    )


def recommend(
    history: DataFrame, cutoff: date = DEFAULT_CUTOFF, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For each user who clicked or converted before ``cutoff``, return the top ``length`` products new to them."""
    training_events = with_event_time(history, *USER_PRODUCT).filter(
        is_event_type(CLICK, CONVERSION) & (F.col("at") < day_start_micros(cutoff))
    )
    interactions = materialize(training_events.select(*USER_PRODUCT).distinct())
    user_counts = materialize(
        interactions.groupBy("product_id").agg(F.count("*").alias("users"))
    )
    candidate_weights = union_by_name(
        _get_top_candidates(
            interactions,
            _compute_cooccurrence_weights(interactions, user_counts),
            length,
        ),
        _get_popular_fallbacks(interactions, user_counts, length),
        interactions.select(
            "user_id",
            F.col("product_id").alias("candidate"),
            F.lit(True).alias("owned"),
        ),
    )
    candidates = candidate_weights.groupBy(
        "user_id", F.col("candidate").alias("product_id")
    ).agg(F.sum("weight").alias("score"), F.count("owned").alias("owned"))
    top_candidates = top_n_per_group(
        candidates.filter(F.col("owned") == 0),
        ["user_id"],
        [F.desc("score"), "product_id"],
        length,
    )
    return top_candidates.select("user_id", "position", "product_id", "score")


def write_recommendations(recommendations: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, sorted by user and position within partitions, and read it back."""
    table = Table(recommendations.sparkSession, path, RECOMMENDATIONS_SCHEMA)
    return table.replace(recommendations.sortWithinPartitions("user_id", "position"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, training on the history before the default cutoff."""
    recommendations = recommend(read_table(spark, data_dir, "ad_history"))
    return write_recommendations(
        recommendations, create_scratch_dir(spark, "recommendations")
    )
