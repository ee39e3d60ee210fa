"""Predict which recently active users will churn in the next week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import with_event_time
from adtrail.operators.joins import union_by_name
from adtrail.plans.models.evaluation import (
    DEFAULT_CUTOFF,
    compute_classifier_metrics,
    day_start_micros,
    filter_date_range,
    report_metrics,
)
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir

OBSERVED_DAYS = 14
HORIZON_DAYS = 7
FEATURES = ["log_days", "log_recent_days", "days_idle", "days_known", "log_events"]


def build_churn_examples(history: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of ``cutoff`` and the ``churned`` label for users active in the preceding two weeks.

    Each user's active days are encoded as a bitmask, so a single aggregation yields all features.
    """
    age_days = floor_div(day_start_micros(cutoff) - 1 - F.col("at"), clock.DAY).cast(
        "int"
    )
    period = filter_date_range(
        history,
        cutoff - timedelta(days=OBSERVED_DAYS),
        cutoff + timedelta(days=HORIZON_DAYS),
    )
    events = with_event_time(period, "user_id").withColumn("age", age_days)
    is_before_cutoff = F.col("age") >= 0
    user_activity = events.groupBy("user_id").agg(
        F.bit_or(
            F.when(
                is_before_cutoff, F.call_function("shiftleft", F.lit(1), F.col("age"))
            )
        ).alias("days"),
        F.count_if(is_before_cutoff).alias("events"),
        F.bool_and(is_before_cutoff).alias("churned"),
    )
    day_mask = F.col("days")
    return user_activity.filter(F.col("events") > 0).select(
        "user_id",
        F.bit_count(day_mask).alias("active_days"),
        "churned",
        F.log(F.bit_count(day_mask)).alias("log_days"),
        F.log1p(F.bit_count(day_mask % 2**HORIZON_DAYS)).alias("log_recent_days"),
        (F.bit_count(day_mask.bitwiseXOR(day_mask - 1)) - 1).alias("days_idle"),
        F.length(F.bin(day_mask)).alias("days_known"),
        F.length(F.bin("events")).alias("log_events"),
    )


def fit_churn_model(history: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Train on features as of one horizon before ``cutoff``, the latest date whose labels are known by the cutoff."""
    examples = build_churn_examples(history, cutoff - timedelta(days=HORIZON_DAYS))
    # Features have low cardinality, so any number of users aggregates to a few thousand weighted rows.
    weighted_examples = examples.groupBy(
        *FEATURES, F.col("churned").cast("double").alias("label")
    ).count()
    # One pseudo-example per class keeps the fit finite if the data has only one class or is empty.
    prior = history.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in FEATURES),
        F.col("id").cast("double").alias("label"),
        F.lit(1).alias("count"),
    )
    training = materialize(union_by_name(weighted_examples, prior)).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    return LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(training)


def churn_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted churn probability as an expression over the feature columns.

    ``transform`` would serialise the model with its training summary and session, which fails in Spark 4.1 once
    that session has used an ``Observation``.
    """
    terms = (
        F.col(name) * weight
        for name, weight in zip(FEATURES, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_churn(
    history: DataFrame, root: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each recently active user's churn probability and actual label for the week starting at ``cutoff``.

    The model is saved in ``root/model``, and its ROC AUC and log loss in ``root/measures``.
    """
    model = fit_churn_model(history, cutoff)
    model.save(f"{root}/model")
    probability = churn_probability(model).alias("probability")
    scored = materialize(
        build_churn_examples(history, cutoff).select(
            "user_id", "active_days", "churned", probability
        )
    )
    report_metrics(
        history.sparkSession,
        f"{root}/measures",
        compute_classifier_metrics(scored, "churned"),
    )
    return scored


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities at the default cutoff."""
    return predict_churn(
        read_table(spark, data_dir, "ad_history"),
        create_scratch_dir(spark, "churn-model"),
    )
