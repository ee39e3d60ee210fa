"""A Bloom filter of the store's users, so that most lookups for unknown ids never reach the store.

The filter is blocked: all of a user's bits are in one 64-bit word (Putze, Sanders and Singler, 2007). It is therefore
built by aggregating on the word index and probed by joining on it, and never has to fit on a single machine. At two
bytes per user, the false positive rate is about 1 in 200.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import truncating_div
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.profiles import has_user_id
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Table

USERS_PER_WORD = 4
BITS_PER_USER = 6
WORDS_PER_SHARD = 4096

USER_FILTER_SCHEMA = "shard bigint, words array<bigint>, word_count bigint"


def _word_and_bits(word_count: int) -> list[Column]:
    word_index = F.pmod(F.xxhash64("user_id"), F.lit(word_count).cast("bigint"))
    position_hash = F.xxhash64(F.lit("bits"), "user_id")
    bitmask = F.lit(0).cast("bigint")
    for index in range(BITS_PER_USER):
        bit_position = F.shiftright(position_hash, 6 * index).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return [word_index.alias("word"), bitmask.alias("bits")]


def write_user_filter(cells: DataFrame, path: str) -> None:
    """Write a Bloom filter of the store's users to ``path``, overwriting any existing filter."""
    spark = cells.sparkSession
    word_count = (
        cells.agg(F.approx_count_distinct("user_id")).first()[0] // USERS_PER_WORD + 8
    )
    empty_words = spark.range(word_count).select(
        F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits")
    )
    bitmasks = union_by_name(cells.select(*_word_and_bits(word_count)), empty_words)
    words = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    shards = words.groupBy(
        truncating_div(F.col("word"), WORDS_PER_SHARD).alias("shard")
    ).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"),
        F.lit(word_count).cast("bigint").alias("word_count"),
    )
    Table(spark, path, USER_FILTER_SCHEMA).replace(shards)


def screen_requests(requests: DataFrame, path: str) -> DataFrame:
    """Add ``maybe_known`` using only the Bloom filter at ``path``. There are no false negatives."""
    shards = Table(requests.sparkSession, path, USER_FILTER_SCHEMA).read()
    metadata = shards.select("word_count").first()
    if metadata is None:
        raise FileNotFoundError(f"no user filter at {path}")
    words = shards.select(
        "shard", F.posexplode("words").alias("offset", "stored")
    ).select(
        (F.col("shard") * WORDS_PER_SHARD + F.col("offset")).alias("word"), "stored"
    )
    probed = lookup_join(
        requests.select("*", *_word_and_bits(metadata["word_count"])),
        words,
        ["word"],
        "left",
    )
    all_bits_set = F.col("stored").bitwiseAND(F.col("bits")) == F.col("bits")
    return probed.select(
        *requests.columns, (has_user_id() & all_bits_set).alias("maybe_known")
    )


def known_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bloom filter from the store, and screen the requests with it."""
    path = create_scratch_dir(spark, "user-filter")
    write_user_filter(read_table(spark, data_dir, "store_cells"), path)
    return screen_requests(
        read_table(spark, data_dir, "profile_requests").drop("request_ts"), path
    )
