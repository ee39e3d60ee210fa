"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.bpe import resolve_tokenizer_path
from adtrail.llm.html_extraction import extract_main_text, fit_block_classifier
from adtrail.llm.language_id import fit_language_identifier, identify_languages
from adtrail.llm.language_model import score_documents, train_language_model
from adtrail.llm.mixing import plan_mix
from adtrail.llm.near_duplicates import cluster_near_duplicates
from adtrail.llm.neighbours import build_neighbour_index, find_nearest_neighbours
from adtrail.llm.packing import chunk_documents, pack_pieces
from adtrail.llm.repeats import find_repeated_spans
from adtrail.llm.token_counts import count_tokens
from adtrail.llm.vector_duplicates import link_similar_vectors
from adtrail.llm.word_encoder import WordEncoder
from adtrail.sources.datasets import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for the documents in ``fold``, assigned by the CRC-32 of ``doc_id`` as a decimal string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in 4,096-token sequences, replacing its token ids with a checksum."""
    chunks = chunk_documents(
        documents,
        WordEncoder.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)),
        END_ID,
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    index = build_neighbour_index(read_corpus_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(index, F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        MIX_BUDGET,
        MAX_PASSES,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return link_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = F.array_join("blocks", " ")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a five-word shingle similarity of at least 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = train_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.layout().tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_documents(documents, model).select(*columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 400-byte substring deduplication removes per document, with a hash of the remaining bytes."""
    removed_bytes = F.col("n_bytes") - F.length("kept")
    return find_repeated_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
