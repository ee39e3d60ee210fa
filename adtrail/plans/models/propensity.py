"""Logistic model of a user's propensity to respond to a product, with per-product and per-user effects.

One coefficient per user is too many for a vector on a single machine, so coefficients are stored as tables and fitted
one block at a time with penalised Newton steps, each a single aggregation (as in GLMix; Zhang et al., 2016).
"""

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.activity import (
    USER_PRODUCT,
    build_interaction_timeline,
    event_time_for_type,
)
from adtrail.operators.joins import salted_join
from adtrail.operators.loads import aggregate
from adtrail.operators.timeline import Frame, running_min
from adtrail.sources.files import StoragePath
from adtrail.sources.scratch import materialize

# L2 penalty per coefficient block, in fitting order. Each is the inverse of the prior variance of the block's effects.
PENALTIES = {"product_id": 4.0, "user_id": 2.5}

# Clip effects because Newton steps overshoot at rates near 0 or 1. Clip log-odds to keep probabilities within (0, 1).
MAX_EFFECT = 2.0
MAX_LOG_ODDS = 20.0


def find_next_responses(history: DataFrame, trigger: str, response: str) -> DataFrame:
    """Return distinct ``trigger`` event times per user and product, with the next response time as ``responded``."""
    timeline = build_interaction_timeline(
        history,
        [trigger, response],
        responded=running_min(event_time_for_type(response), Frame.FROM_HERE),
    )
    return timeline.filter(trigger).select(*USER_PRODUCT, "at", "responded")


def responded_within(window_micros: int) -> Column:
    """Return whether the next response occurred within ``window_micros`` of the trigger event (inclusive)."""
    return F.coalesce(F.col("responded") - F.col("at") <= window_micros, F.lit(False))


@dataclass(frozen=True)
class PropensityModel:
    """Model whose log-odds are the ``intercept`` plus a row's ``effects``. Unseen users and products contribute 0."""

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, examples: DataFrame, label: Column, path: str) -> "PropensityModel":
        """Train on examples with ``user_id`` and ``product_id``, and save the model to the new directory ``path``.

        The examples are scanned multiple times.
        """
        spark = examples.sparkSession
        counts = F.count("*").alias("trials"), F.count_if("hit").alias("hits")
        pair_counts = materialize(
            aggregate(
                examples.select(*USER_PRODUCT, label.alias("hit")),
                USER_PRODUCT,
                *counts,
            )
        )
        trials, successes = (
            total or 0
            for total in pair_counts.agg(F.sum("trials"), F.sum("hits")).first()
        )
        model = cls(math.log((successes + 0.5) / (trials - successes + 0.5)), {})
        expected = F.col("trials") * F.col("probability")
        for key, penalty in PENALTIES.items():
            newton_step = F.sum(F.col("hits") - expected) / (
                F.sum(expected * (1 - F.col("probability"))) + penalty
            )
            effects = (
                model.score(pair_counts)
                .groupBy(key)
                .agg(_clip(newton_step, MAX_EFFECT).alias("effect"))
            )
            effects.write.parquet(f"{path}/{key}")
            model = replace(
                model, effects={**model.effects, key: _read_effects(spark, path, key)}
            )
        StoragePath(spark, f"{path}/model.json").publish_text(
            json.dumps({"intercept": model.intercept})
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        """Load a model saved by :meth:`fit`."""
        intercept = json.loads(StoragePath(spark, f"{path}/model.json").read_text())[
            "intercept"
        ]
        return cls(
            intercept, {key: _read_effects(spark, path, key) for key in PENALTIES}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, strictly between 0 and 1. The input is scanned multiple times."""
        scored = df
        log_odds = F.lit(self.intercept)
        row_struct = F.struct(*df.columns)
        for key, effects in self.effects.items():
            renamed_effects = effects.withColumnRenamed("effect", f"{key}_effect")
            scored = salted_join(
                scored, renamed_effects, key, row_struct, "left", like=df, sized=True
            )
            log_odds += F.coalesce(f"{key}_effect", F.lit(0.0))
        return scored.select(
            *df.columns,
            (1 / (1 + F.exp(-_clip(log_odds, MAX_LOG_ODDS)))).alias("probability"),
        )


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def _read_effects(spark: SparkSession, path: str, key: str) -> DataFrame:
    return spark.read.schema(f"{key} string, effect double").parquet(f"{path}/{key}")
