"""Well-formed synthetic ad events for load tests.

Each random value is a hash of the seed, the field and the event's ``seq``, so the output is independent of partitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import uniform
from adtrail.schemas import CLICK, CLICK_REVENUE_RANGE, CONVERSION, IMPRESSION

# Traffic profile of a healthy producer.
USER_NUMBERS = range(100, 1000)
PRODUCTS = ("PROD-A", "PROD-B", "PROD-C", "PROD-D", "PROD-E")
EVENT_TYPE_WEIGHTS = {IMPRESSION: 0.80, CLICK: 0.15, CONVERSION: 0.05}
EVENTS_PER_SECOND = 20

DEFAULT_SEED = 42
DEFAULT_START = 1_700_000_000.0


def generate_ad_events(
    spark: SparkSession,
    num_events: int | None,
    seed: int = DEFAULT_SEED,
    start: float = DEFAULT_START,
    rate: int = EVENTS_PER_SECOND,
) -> DataFrame:
    """Generate ``rate`` events per second from epoch second ``start``, as a stream if ``num_events`` is None."""
    if rate <= 0:
        raise ValueError(f"rate must be positive, not {rate}")
    if num_events is None:
        seq_df = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", rate)
            .load()
            .select("value")
        )
    else:
        seq_df = spark.range(num_events)

    def random_uniform(field: str) -> Column:
        return uniform(F.lit(f"{seed}:{field}"), F.col("seq"))

    def random_choice(field: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(choices)), (random_uniform(field) * len(choices)).cast("int")
        )

    type_index = sum(
        (random_uniform("type") >= threshold).cast("int")
        for threshold in list(accumulate(EVENT_TYPE_WEIGHTS.values()))[:-1]
    )
    user_number = USER_NUMBERS.start + F.floor(
        random_uniform("user") * len(USER_NUMBERS)
    )
    min_revenue, max_revenue = CLICK_REVENUE_RANGE
    click_revenue = F.round(
        min_revenue + random_uniform("revenue") * (max_revenue - min_revenue), 4
    )
    events = seq_df.toDF("seq").select(
        "seq",
        _as_uuid(
            F.md5(F.concat(F.lit(f"{seed}:id:"), "seq")),
            random_choice("variant", "89ab"),
        ).alias("event_id"),
        F.concat(F.lit("user_"), user_number.cast("string")).alias("user_id"),
        F.get(F.lit(list(EVENT_TYPE_WEIGHTS)), type_index).alias("event_type"),
        random_choice("product", PRODUCTS).alias("product_id"),
        (float(start) + F.col("seq") / rate).alias("event_timestamp"),
    )
    return events.withColumn(
        "revenue", F.when(F.col("event_type") == CLICK, click_revenue).otherwise(0.0)
    )


def _as_uuid(hex_digits: Column, variant: Column) -> Column:
    """Format 32 random hexadecimal digits as a version 4 UUID."""
    groups = [
        F.substring(hex_digits, 1, 8),
        F.substring(hex_digits, 9, 4),
        F.concat(F.lit("4"), F.substring(hex_digits, 14, 3)),
        F.concat(variant, F.substring(hex_digits, 18, 3)),
        F.substring(hex_digits, 21, 12),
    ]
    return F.concat_ws("-", *groups)
