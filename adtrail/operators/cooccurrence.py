"""Count the users shared by each product pair using blockwise sparse matrix multiplication.

Each user's products form one row of a binary matrix A, and the co-occurrence counts are A'A. Each task multiplies a
block of rows and emits one count per product pair, which avoids materializing a row per user and pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.joins import lookup_join

# Users with more products than this are split into tiles of about this size, which are multiplied in separate tasks.
TILE_WIDTH = 2048

# Number of matrix entries a task multiplies at a time, and number of counts it buffers before emitting a batch.
BLOCK_SIZE = 2_000_000

_PAIR = ("product_a", "product_b")


def shared_users(
    edges: DataFrame, min_shared: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return the product pairs (``product_a`` < ``product_b``) whose ``shared_users`` is at least ``min_shared``.

    ``edges`` must contain distinct ``(user_id, product_id)`` pairs and is scanned several times.
    """
    product_counts = edges.groupBy("user_id").agg(F.count("*").alias("width"))
    top_user = product_counts.orderBy(F.desc("width")).first()
    if top_user is None or top_user["width"] <= tile_width:
        matrix_rows = edges.groupBy("user_id").agg(
            F.sort_array(F.collect_list("product_id")).alias("products")
        )
        pair_counts = _sum_block_products(matrix_rows.withColumn("split", F.lit(0)))
    elif min_shared < 2:
        pair_counts = _sum_block_products(
            _build_tile_pairs(edges, product_counts, tile_width)
        )
    else:
        # Pairs unique to the top user cannot reach min_shared, so only count that user toward other users' pairs.
        is_top_user = F.col("user_id") == top_user["user_id"]
        pair_counts = _sum_block_products(
            _build_tile_pairs(edges.filter(~is_top_user), product_counts, tile_width)
        )
        for side in _PAIR:
            top_user_products = edges.filter(is_top_user).select(
                F.col("product_id").alias(side), F.lit(1).alias(f"has_{side}")
            )
            pair_counts = lookup_join(pair_counts, top_user_products, [side], "left")
        has_both = F.coalesce(F.col("has_product_a") * F.col("has_product_b"), F.lit(0))
        pair_counts = pair_counts.select(
            *_PAIR, (F.col("shared_users") + has_both).alias("shared_users")
        )
    return pair_counts.filter(F.col("shared_users") >= min_shared)


def _build_tile_pairs(
    edges: DataFrame, product_counts: DataFrame, tile_width: int
) -> DataFrame:
    """Build one row per user and tile pair. ``split`` is the second tile's offset, or 0 if the tiles are the same."""
    heavy_users = product_counts.filter(F.col("width") > tile_width)
    tile_count = F.coalesce(F.ceil(F.col("width") / tile_width), F.lit(1))
    replicated = lookup_join(edges, heavy_users, ["user_id"], "left").select(
        "user_id",
        "product_id",
        F.pmod(F.xxhash64("product_id"), tile_count).alias("tile"),
        F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("other"),
    )
    tile_pairs = replicated.groupBy(
        "user_id",
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
    )
    return tile_pairs.agg(
        F.sort_array(F.collect_list(F.struct("tile", "product_id")))[
            "product_id"
        ].alias("products"),
        F.count_if(F.col("tile") < F.col("other")).alias("split"),
    )


def _sum_block_products(matrix_rows: DataFrame) -> DataFrame:
    """Sum the per-block matrix products. The helpers are nested so that executors don't need this package installed."""

    def multiply_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        encoded = (
            pc.list_flatten(block["products"])
            .cast(pa.large_string())
            .combine_chunks()
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy()
        product_ids = encoded.dictionary
        row_lengths = (
            pc.list_value_length(block["products"]).to_numpy().astype(np.int64)
        )
        row_end = np.repeat(np.cumsum(row_lengths), row_lengths)
        split = np.repeat(block["split"].to_numpy(), row_lengths)
        second_tile_start = row_end - np.repeat(row_lengths, row_lengths) + split
        index = np.arange(len(codes))
        # Pair each entry with the later entries in its row. In a two-tile row, pair the first tile with the second.
        pair_start = np.where(
            split == 0,
            index + 1,
            np.where(index < second_tile_start, second_tile_start, row_end),
        )

        buffer, buffered_count = [], 0
        indices_by_product = np.split(
            np.argsort(codes), np.cumsum(np.bincount(codes))[:-1]
        )
        for product_code, indices in enumerate(indices_by_product):
            lengths = row_end[indices] - pair_start[indices]
            offsets = np.repeat(row_end[indices] - np.cumsum(lengths), lengths)
            paired_codes, counts = np.unique(
                codes[offsets + np.arange(len(offsets))], return_counts=True
            )
            buffer.append(
                (np.full(len(paired_codes), product_code), paired_codes, counts)
            )
            buffered_count += len(paired_codes)
            if (
                buffered_count >= BLOCK_SIZE
                or product_code == len(indices_by_product) - 1
            ):
                left_codes, right_codes, user_counts = map(np.concatenate, zip(*buffer))
                id_arrays = [
                    product_ids.take(side).cast(pa.string())
                    for side in (left_codes, right_codes)
                ]
                yield pa.record_batch(
                    [*id_arrays, pa.array(user_counts, pa.int64())],
                    names=["one", "other", "users"],
                )
                buffer, buffered_count = [], 0

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, entry_count = [], 0
        for batch in batches:
            block.append(batch)
            entry_count += len(batch["products"].flatten())
            if entry_count >= BLOCK_SIZE:
                yield from multiply_block(pa.Table.from_batches(block))
                block, entry_count = [], 0
        if entry_count:
            yield from multiply_block(pa.Table.from_batches(block))

    partial_counts = matrix_rows.select("products", "split").mapInArrow(
        multiply_partition, "one string, other string, users bigint"
    )
    pairs = partial_counts.groupBy(
        F.least("one", "other").alias("product_a"),
        F.greatest("one", "other").alias("product_b"),
    )
    return pairs.agg(F.sum("users").alias("shared_users"))
