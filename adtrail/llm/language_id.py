"""Word-level language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known character n-grams, backing off to shorter n-grams until at least one matches. A
language gets a fixed penalty for each feature it lacks. The prediction is the language with the highest mean score
over all words in the text.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    runs,
    splitmix64,
)
from adtrail.llm.frames import deterministic_uniform, sanitize_text
from adtrail.llm.tasks import (
    bounded_batches,
    bounded_ranges,
    byte_lengths,
    map_arrow_batches,
    ship_library,
)
from adtrail.llm.words import Words, hash_words, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BATCH_BYTES = 4 * 2**20

# Feature kinds in backoff order: whole words, then character n-grams of these lengths.
WHOLE_WORD = 0
BACKOFF = (WHOLE_WORD, 5, 4, 3, 2, 1)


@dataclass(frozen=True)
class FeatureTable:
    """Sparse (CSR) feature-by-language table of gains: log10 frequencies relative to the missing-feature penalty."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its languages, most frequent first, and one lookup table per feature kind."""

    languages: tuple[str, ...]
    tables: dict[int, FeatureTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        lang_ids = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            words = _split_letter_words(texts)
            sums = [
                row_sums(gains[words.codes], words.counts)
                for gains in self._word_gains(words.distinct)
            ]
            means = np.array(sums) / np.maximum(words.counts, 1)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            lang_ids = np.where(has_letter, means.argmax(axis=0), lang_ids)
            confidence = has_letter / (10 ** (means - means.max(axis=0))).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the gain matrix, with one row per language and one column per word."""
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for kind, table in self.tables.items():
            features, word_indices = _extract_features(words.take(unmatched), kind)
            rows = table.features.get_indexer(features)
            word_indices = word_indices[rows >= 0]
            rows = rows[rows >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unmatched))
            lengths = table.offsets[rows + 1] - table.offsets[rows]
            entries = concat_ranges(table.offsets[rows], lengths)
            word_indices = np.repeat(word_indices, lengths)
            flat_indices = (
                table.languages[entries].astype(np.int64) * len(words)
                + unmatched[word_indices]
            )
            np.add.at(
                gains.reshape(-1),
                flat_indices,
                table.gains[entries] / match_counts[word_indices],
            )
            unmatched = unmatched[match_counts == 0]
        return gains


def fit_language_identifier(
    labelled: DataFrame, sample_bytes: int = 8 * 2**20, max_features: int = 2_000_000
) -> LanguageIdentifier:
    """Train on ``labelled`` (``text``, ``lang``), skipping rows with no text or no label.

    Each language is trained on a hash-based sample of whole texts totalling about ``sample_bytes``. The model keeps the
    most frequent features per language and kind, at most ``max_features`` in total (22 bytes each), so it can be
    broadcast. Returns an empty model if no rows are usable. Raises ValueError above ``MAX_LANGUAGES`` languages.
    """
    texts = labelled.select("lang", sanitize_text()).where(
        "lang IS NOT NULL AND text != ''"
    )
    lang_sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    lang_sizes = dict(
        lang_sizes.orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages are labelled")
    if not lang_sizes:
        return LanguageIdentifier((), {})

    lang_id = (F.array_position(F.lit(list(lang_sizes)), F.col("lang")) - 1).cast("int")
    sample_fraction = F.lit([sample_bytes / size for size in lang_sizes.values()])[
        lang_id
    ]
    sample = texts.where(deterministic_uniform("text") < sample_fraction).select(
        lang_id.alias("language"), "text"
    )
    partial_counts = map_arrow_batches(
        sample, _count_features, "language short, kind byte, feature long, count long"
    )
    counts = partial_counts.groupBy("language", "kind", "feature").agg(
        F.sum("count").alias("count")
    )
    by_frequency = Window.partitionBy("language", "kind").orderBy(
        F.desc("count"), "feature"
    )
    top_k = max(1, max_features // (len(lang_sizes) * len(BACKOFF)))
    top_features = counts.withColumn("place", F.row_number().over(by_frequency)).where(
        F.col("place") <= top_k
    )
    top_features = top_features.drop("place").toArrow()
    tables = {
        kind: _build_feature_table(top_features.filter(pc.field("kind") == kind))
        for kind in BACKOFF
    }
    return LanguageIdentifier(tuple(lang_sizes), tables)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``documents`` (``doc_id``, ``text``).

    Predictions use the full text and no other column, and need no shuffle. The score is the language's probability for
    an average word, so it is lower for mixed-language text. Null texts and texts without letters get ``und`` with score
    0, as do all texts if the model is empty. Ties go to the more frequent language. Null ids and duplicate rows are
    preserved.
    """
    predicted = documents.select(
        "doc_id",
        _prediction_column(documents.sparkSession, identifier).alias("prediction"),
    )
    return predicted.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns to ``languages`` (default: any) with score >= ``min_score``."""
    prediction = _prediction_column(documents.sparkSession, identifier)
    allowed_languages = list(identifier.languages if languages is None else languages)
    return documents.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(identifier)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batch_ranges = bounded_ranges(byte_lengths(texts), BATCH_BYTES)
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[start:end])
                for start, end in batch_ranges
            ]
        )

    return predict(sanitize_text())


def _split_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and marks."""
    tokens = split_words(texts)
    subtokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"[^\p{L}\p{M}]+", " "
        )
    )
    lengths = subtokens.counts[tokens.codes]
    codes = subtokens.codes[
        concat_ranges(lengths_to_offsets(subtokens.counts)[tokens.codes], lengths)
    ]
    return Words(subtokens.distinct, codes, row_sums(lengths, tokens.counts))


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes of one kind and their word indices. For n > 1, words are space-padded on both sides."""
    if kind == WHOLE_WORD:
        return hash_words(words).view(np.int64), np.arange(len(words))
    padded = pc.binary_join_element_wise(
        "", words.cast(pa.string()), "", " " if kind > 1 else ""
    )
    code_points = np.frombuffer(
        to_byte_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(lengths - kind + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(kind):
        hashes = splitmix64(hashes + code_points[starts + offset])
    return hashes.view(np.int64), row_indices(ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        for language in pc.unique(batch["language"]).to_pylist():
            words = _split_letter_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            for kind in BACKOFF:
                features, word_indices = _extract_features(words.distinct, kind)
                codes, distinct = pd.factorize(features)
                counts = np.bincount(codes, word_counts[word_indices])
                yield np.full(len(distinct), language), np.full(
                    len(distinct), kind
                ), distinct, counts


def _build_feature_table(feature_counts: pa.Table) -> FeatureTable:
    feature_counts = feature_counts.sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    features, languages, counts = (
        feature_counts[name].to_numpy() for name in ("feature", "language", "count")
    )
    totals = np.bincount(languages, counts)
    # The penalty treats a missing feature as 0.1 occurrences in the largest sample.
    gains = np.log10(counts / totals[languages] * 10 * totals.max(initial=1))
    starts, lengths = runs(features)
    return FeatureTable(
        pd.Index(features[starts]),
        lengths_to_offsets(lengths),
        languages,
        gains.astype(np.float32),
    )
