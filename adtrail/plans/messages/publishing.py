"""Producer jobs: publish events to the message log and generate load test data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail import schemas
from adtrail.operators.messages import encode_events
from adtrail.sources.datasets import read_table
from adtrail.sources.generator import generate_ad_events
from adtrail.sources.message_log import LOG_SCHEMA, publish_messages
from adtrail.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

_WIRE_SCHEMA = StructType([schemas.EVENTS_SCHEMA[name] for name in schemas.WIRE_FIELDS])


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the producers' events, and return each logged message with its batch, size and decoded fields."""
    log_path = f"{create_scratch_dir(spark, 'publish')}/log"
    published_count = publish_messages(
        encode_events(read_table(spark, data_dir, "ad_events")), log_path
    )
    logger.info("published %d events to %s", published_count, log_path)
    event = F.from_json(F.col("payload").cast("string"), _WIRE_SCHEMA)
    messages = (
        spark.read.schema(LOG_SCHEMA)
        .parquet(log_path, recursiveFileLookup=True)
        .withColumn("event", event)
    )
    return messages.select(
        "seq",
        "batch_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "event.*",
    )


def generate_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic events as the history has rows, to load-test ingestion at the current volume."""
    return generate_ad_events(spark, read_table(spark, data_dir, "ad_history").count())
