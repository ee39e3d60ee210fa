"""Training and scoring for a sharded trigram language model, stored as a directory of compact tries.

The model is unpruned, so it grows with the corpus and is never loaded in one place. Training shuffles count records to
their shards (see ``ngram_records``), and each shard's task writes one trie (see ``kneser_ney`` and ``ngram_trie``).
Scoring partitions lookup records the same way, and each task memory-maps its shard's file.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import parcels
from adtrail.llm.array_files import mmap_arrays, write_arrays
from adtrail.llm.arrays import factorize, row_sums, splitmix64
from adtrail.llm.frames import settle, sanitize_text
from adtrail.llm.kneser_ney import ShardCounts, distinct_pairs
from adtrail.llm.ngram_records import OMITTED, Layout, Tokens, tokenize
from adtrail.llm.ngram_trie import Trie
from adtrail.llm.tasks import (
    bounded_batches,
    iter_groups,
    map_arrow_batches,
    map_arrow_groups,
)
from adtrail.session import get_shuffle_partitions
from adtrail.sources.files import StoragePath
from adtrail.sources.scratch import create_scratch_dir

# Building a shard takes about 150 bytes of memory per token.
SHARD_TOKENS = 800_000

# Maximum number of words listed in the layout, at 20 bytes each. Affects data sizes but not probabilities.
LISTED_WORDS = 2**21

_BATCH_BYTES = 8 * 2**20
_MAX_BUFFERED_KEYS = 2**18

# Scores are summed in fixed point with these units, so totals don't depend on the order in which shard results arrive.
_BASE_UNIT, _GAIN_UNIT = -(2.0**-32), 2.0**-12
_NULL_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class LanguageModel:
    """A trained model stored in ``folder``, a fully qualified URI that all executors can read."""

    folder: str

    def layout(self) -> Layout:
        return Layout(**mmap_arrays(self.layout_file()))

    def layout_file(self) -> str:
        return f"{self.folder}/layout.arrow"

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:08}.arrow"


def train_language_model(
    documents: DataFrame,
    folder: str | None = None,
    discount: float = 0.9,
    shard_tokens: int = SHARD_TOKENS,
    listed_words: int = LISTED_WORDS,
) -> LanguageModel:
    """Train on the full ``text`` of all ``documents`` and write the model to a new ``folder`` (default: scratch space).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or empty text yields
    only the end token. Duplicate rows are counted each time. With empty input, every token has probability 1.
    """
    spark = documents.sparkSession
    model_dir = StoragePath(spark, folder or create_scratch_dir(spark, "model"))
    if model_dir.children():
        raise FileExistsError(f"{folder} is not empty")
    model_dir.make_folder()
    model = LanguageModel(model_dir.qualified())
    texts = documents.select(sanitize_text())
    write_arrays(
        model.layout_file(), asdict(_plan_layout(texts, shard_tokens, listed_words))
    )
    shard_shuffler = parcels.RecordShuffler(model.layout().shards)
    reduce_shuffler = parcels.RecordShuffler(-(-model.layout().shards // 2))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        layout = model.layout()
        return (
            shard_shuffler.pack(*_build_count_records(batch, layout))
            for batch in bounded_batches(batches, "text", _BATCH_BYTES)
        )

    def unpack_shard_counts(group: pa.Table) -> ShardCounts:
        middle, after, before, counts = parcels.unpack_all(group["parcel"], 4)
        return ShardCounts(model.layout(), before, middle, after, counts)

    def emit_partial_counts(table: pa.Table) -> Iterator[tuple]:
        for group in iter_groups(table, ["route"]):
            before, middle, after, *partials = unpack_shard_counts(group).shared_parts()
            origin_ids = (group["route"][0].as_py() << 32) + np.arange(len(middle))
            key_hashes = splitmix64(
                splitmix64(before) + middle.view(np.uint64)
            ) + after.view(np.uint64)
            yield reduce_shuffler.pack(
                reduce_shuffler.spread(key_hashes),
                [origin_ids, before, middle, after, *partials],
            )

    def sum_partial_counts(table: pa.Table) -> Iterator[tuple]:
        for group in iter_groups(table, ["route"]):
            origin_ids, *key_columns, totals, distinct_counts = parcels.unpack_all(
                group["parcel"], 6
            )
            before, middle, after = (factorize(words)[0] for words in key_columns)
            key_codes = distinct_pairs(
                distinct_pairs(middle, after).of_row, before
            ).of_row
            sums = (
                np.bincount(key_codes, partials).astype(np.int64)[key_codes]
                for partials in (totals, distinct_counts)
            )
            yield shard_shuffler.pack(origin_ids >> 32, [origin_ids & 2**32 - 1, *sums])

    def write_shard(
        key: tuple[pa.Scalar], records: pa.Table, shard_totals: pa.Table
    ) -> pa.Table:
        counts = unpack_shard_counts(records)
        sums = parcels.unpack_all(shard_totals["parcel"].drop_null(), 3)
        counts.complete(sums[1:, np.argsort(sums[0])])
        size_bytes = write_arrays(
            model.shard_file(key[0].as_py()), counts.to_trie(discount)
        )
        return pa.table({"trigrams": [counts.trigram_count], "bytes": [size_bytes]})

    # Both passes over the records reuse this shuffle.
    trigram_counts = shard_shuffler.forward(
        map_arrow_batches(texts, count_trigrams, parcels.SCHEMA)
    ).repartition("route")
    partial_counts = reduce_shuffler.forward(
        map_arrow_groups(trigram_counts, ["route"], emit_partial_counts, parcels.SCHEMA)
    )
    global_counts = shard_shuffler.forward(
        map_arrow_groups(partial_counts, ["route"], sum_partial_counts, parcels.SCHEMA)
    )
    # Write a file even for empty shards, so that a missing file is always an error.
    all_shards = spark.range(shard_shuffler.destinations, numPartitions=1).select(
        F.col("id").cast("int").alias("route")
    )
    global_counts = global_counts.unionByName(all_shards, allowMissingColumns=True)
    settle(
        trigram_counts.groupBy("route")
        .cogroup(global_counts.groupBy("route"))
        .applyInArrow(write_shard, "trigrams long, bytes long")
    )
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of ``documents`` (``doc_id``, ``text``).

    Returns one row per id with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram
    log10 probability) and ``score`` (log10 probability under the full model). A null or empty text has only the end
    token. Rows with the same id, including null, are aggregated as one document. Empty input gives an empty result.
    """
    shard_shuffler = parcels.RecordShuffler(model.layout().shards)
    reduce_shuffler = parcels.RecordShuffler(
        get_shuffle_partitions(documents.sparkSession)
    )

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        layout = model.layout()
        return (
            shard_shuffler.pack(*_build_lookup_records(batch, layout, shard_shuffler))
            for batch in bounded_batches(batches, "text", _BATCH_BYTES)
        )

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        layout = model.layout()
        current_shard = None
        trie = None
        for shard, (_, doc_ids, *words) in parcels.unpack_by_route(batches):
            if shard != current_shard:
                current_shard = shard
                trie = Trie(mmap_arrays(model.shard_file(shard)))
            yield doc_ids, *_token_scores(layout, trie, words)

    def emit_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_ids, *sums, gain in _combine_partial_sums(score_lookups(batches)):
            # Route adjacent ids to the same reducer to keep the packed payloads small.
            yield reduce_shuffler.pack(
                reduce_shuffler.spread(doc_ids >> 8), [doc_ids, *sums, _to_zigzag(gain)]
            )

    def sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        decoded = (
            (*records[1:-1], _from_zigzag(records[-1]))
            for _, records in parcels.unpack_by_route(batches)
        )
        return (
            (pa.array(doc_ids, mask=doc_ids == _NULL_ID), *sums)
            for doc_ids, *sums in _combine_partial_sums(decoded)
        )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    lookups = parcels.partition_by_route(
        shard_shuffler.forward(map_arrow_batches(texts, emit_lookups, parcels.SCHEMA))
    )
    partial_scores = parcels.partition_by_route(
        reduce_shuffler.forward(
            map_arrow_batches(lookups, emit_partial_scores, parcels.SCHEMA)
        )
    )
    sums = map_arrow_batches(
        partial_scores,
        sum_partial_scores,
        "doc_id long, tokens long, unknown long, base long, gain long",
    )
    base_score = F.sum("base") * _BASE_UNIT
    return sums.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("tokens") - F.col("unknown")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.sum("gain") * _GAIN_UNIT).alias("score"),
    )


def _plan_layout(texts: DataFrame, shard_tokens: int, listed_words: int) -> Layout:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            tokens = tokenize(batch["text"])
            yield tokens.hashes, np.bincount(tokens.codes)

    partial_counts = map_arrow_batches(texts, count_words, "hash long, uses long")
    word_counts = settle(partial_counts.groupBy("hash").agg(F.sum("uses").alias("n")))
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct frequencies.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    frequencies = histogram["n"].to_numpy()
    bin_counts = histogram["count"].to_numpy()
    frequency_cutoff = int(
        frequencies[np.cumsum(bin_counts) > listed_words].max(initial=0)
    )
    top_words = word_counts.where(F.col("n") > frequency_cutoff).toArrow()
    totals = int(frequencies @ bin_counts), int(bin_counts.sum())
    return Layout.of(
        top_words["hash"].to_numpy(), top_words["n"].to_numpy(), *totals, shard_tokens
    )


def _build_count_records(
    batch: pa.RecordBatch, layout: Layout
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return shard ids and count records for the distinct trigrams, sorted by middle word, then next word."""
    tokens = tokenize(batch["text"])
    word_ids, inverse = np.unique(layout.ids(tokens.hashes), return_inverse=True)
    before, middle, after = (
        inverse.astype(np.int32)[codes] for codes in tokens.trigrams()
    )
    middle, after, bigrams = distinct_pairs(middle, after)
    bigrams, before, trigrams = distinct_pairs(bigrams, before)
    shards, rows, (before, middle, after) = layout.records(
        word_ids, before, middle[bigrams], after[bigrams]
    )
    return shards, [middle, after, before, np.bincount(trigrams).astype(np.int32)[rows]]


def _build_lookup_records(
    batch: pa.RecordBatch, layout: Layout, shuffler: parcels.RecordShuffler
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return shard ids and lookup records for all tokens, plus one summary per text, each tagged with its doc id."""
    tokens = tokenize(batch["text"])
    word_ids = layout.ids(tokens.hashes)
    doc_ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy()
    shards, rows, words = layout.records(word_ids, *tokens.trigrams())
    for column, summary in enumerate(_score_listed_unigrams(layout, word_ids, tokens)):
        words[column] = np.append(words[column], summary)
    return np.append(shards, shuffler.spread(doc_ids)), [
        np.append(np.repeat(doc_ids, tokens.counts)[rows], doc_ids),
        *words,
    ]


def _unigram_scores(layout: Layout, counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(layout.unigram_probability(counts)) / _BASE_UNIT).astype(
        np.int64
    )


def _score_listed_unigrams(
    layout: Layout, word_ids: np.ndarray, tokens: Tokens
) -> tuple[np.ndarray, ...]:
    """Return one summary record per text: (listed token count, ``OMITTED`` middle word, listed unigram score).

    For most texts the shards then only need to return the gain, which halves their output.
    """
    is_listed = layout.is_listed(word_ids).astype(np.int64)
    scores = _unigram_scores(layout, layout.counts[word_ids * is_listed]) * is_listed
    listed_count, listed_score = (
        row_sums(values[tokens.codes], tokens.counts) for values in (is_listed, scores)
    )
    return listed_count, np.full(len(listed_count), OMITTED), listed_score


def _token_scores(
    layout: Layout, trie: Trie, words: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each record's contribution to the token count, unknown count, unigram score and gain over that score.

    A text's middle words are its tokens with the boundary token first, so unlisted unigrams are scored as middle words.
    """
    (listed_count, middle, listed_score), roles, match = (
        words,
        layout.roles(*words),
        trie.look_up(*words),
    )
    is_summary = middle == OMITTED
    is_unlisted = ~layout.is_listed(middle)
    base_score = listed_score * is_summary
    base_score[is_unlisted] = _unigram_scores(layout, match.count[is_unlisted])
    gain = sum(values * role for values, role in zip(match[1:], roles))
    return (
        listed_count * is_summary + is_unlisted,
        is_unlisted & (match.count == 0),
        base_score,
        np.rint(gain / _GAIN_UNIT),
    )


def _to_zigzag(values: np.ndarray) -> np.ndarray:
    """ZigZag-encode 0, -1, 1, -2, ... as 0, 1, 2, 3, ..., since only small non-negative integers pack well."""
    return values << 1 ^ values >> 63


def _from_zigzag(values: np.ndarray) -> np.ndarray:
    return values >> 1 ^ -(values & 1)


def _combine_partial_sums(
    batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Sum columns by the key in the first column, flushing whenever the buffer exceeds ``_MAX_BUFFERED_KEYS``."""
    buffer = []
    for batch in batches:
        sums = _sum_by_key(*batch)
        buffer = _sum_by_key(*map(np.append, buffer, sums)) if buffer else sums
        if len(buffer[0]) > _MAX_BUFFERED_KEYS:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    codes, distinct_keys = pd.factorize(keys, sort=True)
    sums = np.zeros((len(columns), len(distinct_keys)), np.int64)
    for total, column in zip(sums, columns):
        np.add.at(total, codes, column.astype(np.int64))
    return [distinct_keys, *sums]
