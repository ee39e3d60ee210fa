"""Predict click probabilities for impressions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.activity import USER_PRODUCT
from adtrail.plans.journeys.response import CLICK_WINDOW
from adtrail.plans.models.evaluation import (
    DEFAULT_CUTOFF,
    compute_classifier_metrics,
    day_start_micros,
    report_metrics,
)
from adtrail.plans.models.propensity import (
    PropensityModel,
    find_next_responses,
    responded_within,
)
from adtrail.schemas import CLICK, IMPRESSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir


def predict_clicks(
    history: DataFrame, root: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on impressions before ``cutoff`` and score those on or after it.

    The model is saved in ``root/model``, and its ROC AUC and log loss in ``root/measures``.
    """
    cutoff_micros = day_start_micros(cutoff)
    examples = materialize(find_next_responses(history, IMPRESSION, CLICK))
    clicked = responded_within(CLICK_WINDOW)
    # Exclude impressions whose click window reaches the cutoff to avoid label leakage.
    model = PropensityModel.fit(
        examples.filter(F.col("at") < cutoff_micros - CLICK_WINDOW),
        clicked,
        f"{root}/model",
    )
    holdout = examples.filter(F.col("at") >= cutoff_micros).withColumn(
        "shown_at", F.timestamp_micros("at")
    )
    scored = materialize(
        model.score(holdout.select(*USER_PRODUCT, "shown_at", clicked.alias("clicked")))
    )
    report_metrics(
        history.sparkSession,
        f"{root}/measures",
        compute_classifier_metrics(scored, "clicked"),
    )
    return scored


def click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click probability and actual label for each impression on or after the default cutoff."""
    return predict_clicks(
        read_table(spark, data_dir, "ad_history"),
        create_scratch_dir(spark, "click-model"),
    )
