"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DRAW_BITS = 52


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up the upstream shuffle files.

    Spark would otherwise keep those files, several times the size of the corpus, until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def digest(content: Column) -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 128 bits, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _DRAW_BITS) / 2**_DRAW_BITS


def bounded_sample(
    df: DataFrame, sample_key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``sample_key``, filtering out most other rows map-side."""
    return (
        df.filter(sample_key < (2 * sample_size + 100) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(sample_size)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
