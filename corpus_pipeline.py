"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared scratch space and
read back as the next stage's ``docs``. All stages except the last preserve their input columns, including extra columns
of any name. All stages process texts of any length without truncation and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.frames import settle
from adtrail.llm.language_id import fit_language_identifier, filter_by_language
from adtrail.llm.mixing import mix_sources
from adtrail.llm.near_duplicates import drop_near_duplicates
from adtrail.llm.queries import (
    MAX_PASSES,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    packing_layout,
    read_corpus_table,
)
from adtrail.llm.repeats import remove_repeated_spans
from adtrail.llm.words import WORD_PATTERN

MIN_LANGUAGE_SCORE = 0.65

# Fifty words of prose are rarely shorter than this.
PASSAGE_BYTES = 240


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in ``docs``.

    Texts that are null, have no letters or tie between languages are dropped. A document doesn't need its own label,
    but if none is labelled, all are dropped. Retained rows are unchanged, including nulls and duplicates.
    """
    return filter_by_language(docs, fit_language_identifier(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id among exact or near duplicates and one copy of identical rows.

    A null id is kept only if its group has no other id. Null texts and texts without words never match other texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, update ``n_chars``, and drop documents with no words left.

    Null and empty texts are also dropped. Only ``text`` is compared, and duplicate rows count as repeated occurrences.
    """
    deduplicated = remove_repeated_spans(docs, PASSAGE_BYTES).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving their ids, so that each source matches its target weight.

    Null is its own source, null and empty texts have zero weight, and rows sharing an id are sampled equally often.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_PASSES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences and return one row per chunk.

    A null or empty text yields one chunk containing the end token. Chunks of equal length are ordered by id.
    """
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("suffix_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
