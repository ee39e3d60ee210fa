"""Streaming inference: score clicks by conversion probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.measures import is_event_type
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.plans.models.propensity import (
    PropensityModel,
    find_next_responses,
    responded_within,
)
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import read_table, stream_table
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Table
from adtrail.streaming.journeys import CONVERSION_WINDOW
from adtrail.streaming.runner import start_stream

CLICK_SCORES_SCHEMA = (
    "seq bigint, user_id string, product_id string, probability double"
)


def train_conversion_model(
    history: DataFrame, model_path: str, window: int = CONVERSION_WINDOW
) -> None:
    """Train and save a model that predicts whether a click converts within ``window`` microseconds."""
    training_df = materialize(find_next_responses(history, CLICK, CONVERSION))
    PropensityModel.fit(training_df, responded_within(window), model_path)


def score_clicks(
    events: DataFrame,
    model_path: str,
    scores: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the saved model, and append each streamed click's conversion probability to ``scores``."""
    model = PropensityModel.load(events.sparkSession, model_path)
    clicks = (
        with_event_time(events, *USER_PRODUCT)
        .filter(is_event_type(CLICK))
        .select("seq", *USER_PRODUCT)
    )
    return start_stream(
        clicks,
        checkpoint,
        lambda batch_df, batch: scores.append(model.score(batch_df), batch),
        interval,
    )


def stream_conversion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``ad_history``, then score the clicks in the ``ad_events`` stream."""
    root = create_scratch_dir(spark, "conversion-scoring")
    train_conversion_model(read_table(spark, data_dir, "ad_history"), f"{root}/model")
    scores = Table(spark, f"{root}/scores", CLICK_SCORES_SCHEMA)
    events = stream_table(spark, data_dir, "ad_events")
    score_clicks(
        events, f"{root}/model", scores, f"{root}/checkpoint"
    ).awaitTermination()
    return scores.read()
