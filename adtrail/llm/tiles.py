"""Split the cross product of a group's two sides into bounded-size tiles, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import settle
from adtrail.operators.joins import lookup_join


def with_tiles(
    df: DataFrame, keys: Sequence[str], row_size: Column, limit: int
) -> DataFrame:
    """Add a ``tile`` column so each ``is_probe`` row shares exactly one tile with each non-probe row in its group.

    Each side of a group is hash-partitioned by ``node`` into blocks whose ``row_size`` sums to about ``limit``. A row
    is emitted once per block on the opposite side, so a typical small group needs no replication.
    """
    is_probe = F.col("is_probe")
    sides = {"probe_blocks": is_probe, "other_blocks": ~is_probe}
    block_counts = (
        F.ceil(F.sum(F.when(side, row_size)) / limit).alias(name)
        for name, side in sides.items()
    )
    large_groups = settle(
        df.groupBy(*keys)
        .agg(*block_counts)
        .filter("probe_blocks > 1 OR other_blocks > 1")
    )
    height, width = (F.coalesce(name, F.lit(1)) for name in sides)
    row = F.pmod(F.xxhash64("node"), height)
    col = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    col_tiles = F.sequence(col, height * width - 1, width)
    tile = F.explode(F.when(is_probe, row_tiles).otherwise(col_tiles))
    return (
        lookup_join(df, large_groups, keys, "left")
        .withColumn("tile", tile)
        .drop(*sides)
    )
