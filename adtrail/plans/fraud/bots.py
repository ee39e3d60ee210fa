"""Unsupervised bot scoring based on each user's behaviour.

Each user gets five features, all higher for automated traffic. Each feature's baseline is estimated from the user
population as its median and upper spread, which are robust to a minority of bots. The score increases with how far a
user's features exceed the baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import (
    filter_not_null,
    event_time_for_type,
    event_type_flags,
)
from adtrail.operators.sessions import SESSION_GAP
from adtrail.operators.timeline import Frame, Timeline, running_max
from adtrail.schemas import CLICK, IMPRESSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

FEATURES = (
    "click_share",
    "unprompted_share",
    "rapid_share",
    "regularity",
    "sleeplessness",
)

RAPID_GAP = 5 * clock.SECOND

# Pseudo-count added to each ratio's denominator, so users with few events are shrunk toward zero.
SMOOTHING_EVENTS = 10

# Lower bound on the spread, for features that are nearly constant across users.
MIN_SPREAD = 0.05

# Distance from the baseline, in units of spread, at which the score is 0.5.
HALF_SCORE_DISTANCE = 4.0

# Placeholder for null timestamps; sorts before all real ones.
_NULL_TIME_SENTINEL = -(2**62)


def compute_behaviour_features(history: DataFrame) -> DataFrame:
    """Compute each user's count of distinct event timestamps (``events``) and five features between 0 and 1.

    * ``click_share``: share of timestamps with a click.
    * ``unprompted_share``: share of timestamps with a click but no impression in the preceding 30 minutes.
    * ``rapid_share``: share of timestamps within five seconds of the previous one.
    * ``regularity``: how uniform the gaps between events are within sessions.
    * ``sleeplessness``: how evenly session starts cover the hours of the day; human activity has a daily cycle.
    """
    at = F.col("at")
    events = filter_not_null(history, "user_id").withColumn(
        "at", F.coalesce(F.unix_micros("event_timestamp"), F.lit(_NULL_TIME_SENTINEL))
    )
    timeline = Timeline(events, ["user_id"], ["at"])
    scanned = timeline.scan(
        timeline.group_by_position(events).agg(*event_type_flags(IMPRESSION, CLICK)),
        previous=running_max(at, Frame.BEFORE),
        shown=running_max(event_time_for_type(IMPRESSION)),
    )
    has_time = at != _NULL_TIME_SENTINEL
    gap = F.when(at - F.col("previous") <= SESSION_GAP, at - F.col("previous"))
    has_recent_impression = F.coalesce(at - F.col("shown") <= SESSION_GAP, F.lit(False))
    hour_angle = F.when(
        has_time & gap.isNull(),
        F.radians(15 * F.pmod(floor_div(at, clock.HOUR), F.lit(24))),
    )

    def smoothed_ratio(total: Column, observations: Column) -> Column:
        return F.coalesce(total / (observations + SMOOTHING_EVENTS), F.lit(0.0))

    def smoothed_share(condition: Column) -> Column:
        return smoothed_ratio(F.count_if(condition), F.count("*"))

    # Gaps between independent events have a coefficient of variation of 1, which gives a regularity of 0.
    regularity = F.greatest(1 - F.stddev_samp(gap) / F.avg(gap), F.lit(0.0))
    session_count = F.count(hour_angle)
    feature_exprs = (
        smoothed_share(F.col(CLICK)),
        smoothed_share(has_time & F.col(CLICK) & ~has_recent_impression),
        smoothed_share(gap <= RAPID_GAP),
        smoothed_ratio(regularity * F.count(gap), F.count(gap)),
        smoothed_ratio(
            F.greatest(
                session_count
                - F.hypot(F.sum(F.sin(hour_angle)), F.sum(F.cos(hour_angle))),
                F.lit(0.0),
            ),
            session_count,
        ),
    )
    feature_columns = (expr.alias(name) for name, expr in zip(FEATURES, feature_exprs))
    return timeline.aggregate_by_key(
        scanned, F.count("*").alias("events"), *feature_columns
    )


def fit_baseline(features: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each feature's median and spread (90th percentile minus median, at least ``MIN_SPREAD``)."""
    quantiles = features.agg(
        *(F.percentile_approx(name, [0.5, 0.9]) for name in FEATURES)
    ).first()
    quantile_pairs = (pair or (0.0, 0.0) for pair in quantiles)
    return {
        name: (median, max(p90 - median, MIN_SPREAD))
        for name, (median, p90) in zip(FEATURES, quantile_pairs)
    }


def score_users(
    features: DataFrame, baseline: dict[str, tuple[float, float]]
) -> DataFrame:
    """Add ``score``, from 0 for typical users toward 1, and ``main_signal``, the feature furthest above baseline."""
    excess = {
        name: F.greatest((F.col(name) - median) / spread, F.lit(0.0))
        for name, (median, spread) in baseline.items()
    }
    squared_distance = sum(F.pow(value, 2) for value in excess.values())
    top_feature = F.greatest(
        *(
            F.struct(excess[name].alias("excess"), F.lit(name).alias("trait"))
            for name in excess
        )
    )
    return features.withColumns(
        {
            "score": squared_distance / (squared_distance + HALF_SCORE_DISTANCE**2),
            "main_signal": F.when(squared_distance > 0, top_feature["trait"]),
        }
    )


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behaviour features and bot score for every user in the ad history."""
    features = materialize(
        compute_behaviour_features(read_table(spark, data_dir, "ad_history"))
    )
    return score_users(features, fit_baseline(features))
