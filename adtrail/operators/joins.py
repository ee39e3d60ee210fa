"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.chunks import compute_chunk_size
from adtrail.operators.loads import Load, spread, compute_task_count

# Up to this many rows, :func:`prefilter` uses an IN predicate that is pushed down to the file scan.
MAX_LISTED_ROWS = 1000

# Above that, it broadcasts up to this many 64-bit key hashes (16 MB).
MAX_PREFILTER_ROWS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle. A plain join against an
    aggregate on the same keys reuses the aggregate's partitioning instead, leaving a hot key in one task. Null-safe
    equality hashes differently, so each side gets its own shuffle and splitting is always possible.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _partitioned_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Join like :func:`lookup_join` in ``tasks`` partitions. AQE won't split them, so there must be no hot keys."""
    # Struct equality is null-safe for the struct's fields, and the hash is faster to sort.
    join_keys = {"key_hash": F.xxhash64(*keys), "whole_key": F.struct(*keys)}
    left, right = (
        spread(side.withColumns(join_keys).drop(*keys), tasks, *join_keys)
        for side in (df, lookup_df)
    )
    joined = (
        left.join(right, list(join_keys), how)
        .select("*", "whole_key.*")
        .drop(*join_keys)
    )
    return joined.select(*df.columns, *joined.drop(*df.columns).columns)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Column | str,
    how: str = "inner",
    like: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Run a :func:`lookup_join`, salting hot keys by the unique ``row_id`` to distribute their rows across tasks.

    AQE sizes tasks by their input, which underestimates the work when narrow rows each join to a wide row.
    Hot keys are counted in ``like`` if given, which should be a cheaper DataFrame with the same keys as ``df``.
    If ``sized`` is true, the task count is derived from the size of ``df``, which suits a smaller ``lookup_df``.
    """
    like = df if like is None else like
    row_count = like.count()
    rows_per_salt = compute_chunk_size(df.sparkSession, row_count)
    if row_count <= rows_per_salt:
        return lookup_join(df, lookup_df, [key], how)
    salts_per_key = like.groupBy(F.xxhash64(key).alias("key_hash")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    # Safe to broadcast: there are fewer hot keys than chunks.
    hot_keys = F.broadcast(salts_per_key.filter(F.col("salts") > 1))
    salt_count = F.coalesce("salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("key_hash", F.xxhash64(key)).join(
            hot_keys, "key_hash", "left"
        )
        return joined.select(*side.columns, salt.alias("salt"))

    salted = with_salt(df, F.pmod(F.xxhash64(row_id), salt_count))
    replicated = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    if sized and (tasks := compute_task_count(df.sparkSession, row_count)):
        return _partitioned_join(salted, replicated, [key, "salt"], how, tasks).drop(
            "salt"
        )
    return lookup_join(salted, replicated, [key, "salt"], how).drop("salt")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``lookup_df``, using null-safe equality. Both sides may be large.

    Tasks are sized from a sample of ``df``. Hot keys go through :func:`lookup_join`, which can split them.
    """
    load = Load.of(df, keys)
    if not load.tasks:
        return lookup_join(df, lookup_df, keys, "left_semi")
    unskewed_sides = (
        side if load.is_busy is None else side.filter(~load.is_busy)
        for side in (df, lookup_df)
    )
    matched = _partitioned_join(*unskewed_sides, keys, "left_semi", load.tasks)
    if load.is_busy is None:
        return matched
    return union_by_name(
        matched,
        lookup_join(
            df.filter(load.is_busy), lookup_df.filter(load.is_busy), keys, "left_semi"
        ),
    )


def prefilter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key isn't in ``lookup_df``, if that is possible without a shuffle.

    This is only an optimization: matches are always kept, but other rows may be too. A large lookup makes it a no-op.
    """
    lookup_count = lookup_df.count()
    if lookup_count > MAX_PREFILTER_ROWS:
        return df
    if lookup_count <= MAX_LISTED_ROWS:
        key_values = lookup_df.agg(F.collect_set(keys[0])).first()[0]
        return df.filter(F.col(keys[0]).isin(key_values) | F.col(keys[0]).isNull())
    key_hashes = F.broadcast(lookup_df.select(F.xxhash64(*keys).alias("wanted_hash")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Followed by an aggregation, this replaces a full outer join, whose skewed partitions AQE cannot split.
    """
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
