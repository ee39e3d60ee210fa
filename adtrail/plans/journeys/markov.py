"""Attribution by removal effect in a first-order Markov chain of clicks (Anderl et al., 2016).

A journey runs from the start state through a user's clicked products, ending in success on a conversion and in failure
otherwise. Let N(s, p) be the expected number of visits to p from state s, and x(s) the probability of success from s.
Then p is reached with probability N(start, p) / N(p, p), and removing it loses that fraction of x(p). So one linear
system, with one right-hand side for success and one per product, gives every removal effect.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.measures import is_event_type, sum_columns
from adtrail.operators.activity import USER_PRODUCT, filter_not_null, with_event_time
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.timeline import Frame, Timeline, running_max
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

REPORTED_PRODUCTS = 20

# Approximate number of products per solver block; each block is an 8 MB matrix in one task.
BLOCK_PRODUCTS = 1024
TOLERANCE = 1e-12
MAX_SWEEPS = 1000

# Maps a state (None for the start) to its success probability followed by its expected visits to each reported product.
Solution = dict[str | None, Sequence[float]]


def count_transitions(
    history: DataFrame, num_reported: int = REPORTED_PRODUCTS
) -> DataFrame:
    """Count the transitions (``steps``) from each ``origin`` (null: start) to each ``target`` (null: success).

    Transitions to failure are implicit: they are a product's incoming count minus its outgoing count.

    A product with a single click has one incoming and one outgoing transition, so skipping it changes no probability.
    This keeps singleton IDs out of the chain. The ``num_reported`` smallest are retained, since they could be among the
    most clicked.
    """
    order_by = ["at", "converts", "product_id"]
    is_conversion = F.col("converts")
    events = with_event_time(history, *USER_PRODUCT).filter(
        is_event_type(CLICK, CONVERSION)
    )
    steps = events.select(
        *USER_PRODUCT, "at", is_event_type(CONVERSION).alias("converts")
    )
    singletons = materialize(
        steps.filter(~is_conversion)
        .groupBy("product_id")
        .count()
        .filter(F.col("count") == 1)
    )
    retained_ids = [
        row["product_id"] for row in singletons.orderBy("product_id").take(num_reported)
    ]
    is_state = (
        is_conversion | F.col("count").isNull() | F.col("product_id").isin(retained_ids)
    )

    timeline = Timeline(steps, ["user_id"], order_by)
    scanned = timeline.running(
        timeline.distinct(lookup_join(steps, singletons, ["product_id"], "left")),
        state=running_max(F.when(is_state, F.struct(*order_by)), Frame.BEFORE),
        previous=running_max(F.struct("at", "converts"), Frame.BEFORE),
    )
    origin = F.when(~F.col("state.converts"), F.col("state.product_id"))
    target = F.when(~is_conversion, F.col("product_id"))
    journey_steps = scanned.filter(
        is_state & (~is_conversion | ~F.col("previous.converts"))
    )
    return journey_steps.groupBy(origin.alias("origin"), target.alias("target")).agg(
        F.count("*").alias("steps")
    )


def compute_removal_effects(
    history: DataFrame, products: int = REPORTED_PRODUCTS
) -> DataFrame:
    """For the most clicked products, compute the share of conversion probability lost if a visit leads to failure."""
    transitions = materialize(count_transitions(history, products))
    clicks = (
        filter_not_null(transitions, "target")
        .groupBy(F.col("target").alias("origin"))
        .agg(F.sum("steps").alias("visits"))
    )
    top_products = clicks.orderBy(F.desc("visits"), "origin").take(products)
    product_ids = [product for product, _ in top_products]

    # Failed journeys through only singleton products are omitted. This scales all probabilities equally, so removal
    # effects are unchanged.
    starts = (
        transitions.filter(F.col("origin").isNull())
        .groupBy("origin")
        .agg(F.sum("steps").alias("visits"))
    )
    chain = lookup_join(transitions, union_by_name(clicks, starts), ["origin"]).select(
        "origin", "target", (F.col("steps") / F.col("visits")).alias("chance")
    )
    solution = _solve_block_jacobi(
        chain, product_ids, blocks=max(1, math.ceil(clicks.count() / BLOCK_PRODUCTS))
    )

    success_prob, effects = solution[None][0], []
    for column_index, (product, visits) in enumerate(top_products, start=1):
        lost_prob = (
            solution[None][column_index]
            / solution[product][column_index]
            * solution[product][0]
        )
        effects.append(
            {
                "product_id": product,
                "clicks": visits,
                "removal_effect": lost_prob / success_prob if success_prob else None,
            }
        )
    schema = pa.schema(
        {
            "product_id": pa.string(),
            "clicks": pa.int64(),
            "removal_effect": pa.float64(),
        }
    )
    return history.sparkSession.createDataFrame(pa.Table.from_pylist(effects, schema))


def _solve_block_jacobi(
    chain: DataFrame, product_ids: list[str], blocks: int
) -> Solution:
    """Run block Jacobi iteration: each block of states is solved exactly, given the other blocks' previous values.

    Values increase monotonically, so iteration stops when every column total has converged. A single-block chain is
    exact after one sweep.
    """
    columns = [f"side_{index}" for index in range(len(product_ids) + 1)]
    origin, target = F.col("origin"), F.col("target")
    origin_block, target_block = (
        F.pmod(F.xxhash64(state), F.lit(blocks)) for state in (origin, target)
    )

    def solve_block(terms: pa.Table) -> pa.Table:
        """Solve one block's linear system. Nested so that executors don't need this package installed."""
        states = pc.unique(
            pa.chunked_array(
                [*terms["origin"].chunks, *terms["target"].drop_null().chunks]
            )
        )
        row_indices = pc.index_in(terms["origin"], states).to_numpy()
        transitions = terms.filter(pc.field("target").is_valid())
        matrix = np.eye(len(states))
        matrix_indices = tuple(
            pc.index_in(transitions[endpoint], states).to_numpy()
            for endpoint in ("origin", "target")
        )
        matrix[matrix_indices] -= transitions["chance"].to_numpy()
        rhs = [
            np.bincount(row_indices, terms[name].fill_null(0).to_numpy(), len(states))
            for name in columns
        ]
        return pa.table(
            [states, *np.linalg.solve(matrix, np.transpose(rhs)).T],
            names=["origin", *columns],
        )

    chain = materialize(chain)
    schema = ", ".join(["origin string", *(f"{name} double" for name in columns)])
    unit_vectors = [
        (product, *(float(column == rhs_column) for column in columns))
        for product, rhs_column in zip(product_ids, columns[1:])
    ]
    fixed_terms = union_by_name(
        chain.sparkSession.createDataFrame(unit_vectors, schema),
        chain.filter(target.isNull()).select(origin, F.col("chance").alias(columns[0])),
        chain.filter(target.isNotNull() & (origin_block == target_block)),
    )
    cross_block_transitions = chain.filter(
        target.isNotNull() & (origin_block != target_block)
    )
    weighted_values = [(F.col("chance") * F.col(name)).alias(name) for name in columns]
    terms, totals = fixed_terms, np.zeros(len(columns))
    for _ in range(MAX_SWEEPS):
        values = materialize(
            terms.withColumn("block", origin_block)
            .groupBy("block")
            .applyInArrow(solve_block, schema)
        )
        previous_totals = totals
        totals = np.array(values.agg(*sum_columns(*columns)).first())
        if np.all(totals - previous_totals <= TOLERANCE * totals):
            solution = {
                row[0]: row[1:]
                for row in values.filter(
                    origin.isNull() | origin.isin(product_ids)
                ).collect()
            }
            return {None: [0.0] * len(columns), **solution}
        cross_block_terms = lookup_join(
            cross_block_transitions,
            values.withColumnRenamed("origin", "target"),
            ["target"],
        )
        terms = union_by_name(
            fixed_terms, cross_block_terms.select(origin, *weighted_values)
        )
    raise RuntimeError(f"the chain's chances did not settle in {MAX_SWEEPS} sweeps")


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removal effects of the twenty most clicked products in the ad history."""
    return compute_removal_effects(read_table(spark, data_dir, "ad_history"))
