"""Synthetic corpora and single-machine reference implementations of shared steps."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tiles import with_tiles
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "bands blocks class_id component content copies count draw first found group identity ids kept key leader length "
    "lot mix n_bytes n_tokens node offset piece prediction rank rule score size spans target tile weight"
).split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence[int | None] = ()
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def random_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(seed, num_words, alphabet))


@contextmanager
def counted_tiles(module: ModuleType) -> Iterator[list[int]]:
    """Patch ``with_tiles`` in ``module`` and yield a list that records the output row count of each call."""
    row_counts = []

    def with_tiles_spy(*args) -> DataFrame:
        tiles = with_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    with patch.object(module, "with_tiles", with_tiles_spy):
        yield row_counts


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        smaller, larger = sorted([find_root(src), find_root(dst)])
        parents[larger] = smaller
    return {node: find_root(node) for node in parents}
