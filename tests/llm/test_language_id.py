"""Tests for language identification, which uses known words and falls back to character n-grams."""

import pyarrow as pa
import pytest

from adtrail.llm import queries
from adtrail.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import frame

# Two synthetic languages. The second has one loanword spelled in the alphabet of the first.
LETTERS = {"aa": "abcdeé", "bb": "uvwxyz"}
LOAN_WORD = "abcabcabcabc"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (random_text(0, 900, LETTERS["aa"]), "aa"),
        (f"{random_text(1, 600, LETTERS['bb'])} {LOAN_WORD}", "bb"),
    ]
    rows += [(f"{LOAN_WORD}abc " * 50, "aa")]
    invalid_rows = [(None, "cc"), ("", "cc"), ("klm nop", None)]
    return fit_language_identifier(
        with_conflicting_columns(
            frame(spark, rows + invalid_rows, "text string, lang string")
        )
    )


def test_known_words_take_precedence_over_character_ngrams(identifier):
    texts = [
        LOAN_WORD,
        LOAN_WORD.upper() + "!",
        LOAN_WORD * 2,
        "zyxwvuzyxwvu",
        "kékék",
        "kzk",
    ]
    assert identifier.predict(pa.array(texts)).field("lang_pred").to_pylist() == [
        "bb",
        "bb",
        "aa",
        "bb",
        "aa",
        "bb",
    ]


def test_handles_edge_case_rows(spark, identifier):
    mostly_bb_text = f"{random_text(2, 100_000, LETTERS['aa'])} {random_text(3, 900_000, LETTERS['bb'])}"
    texts = [None, "", "12 !? ́", "中文", mostly_bb_text, "abc", "abc"]
    ids = [0, 1, 2, None, 4, 5, 5]
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    predictions = identify_languages(documents, identifier).collect()
    assert predictions[:4] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (None, "aa", 0.5),
    ]
    assert [row.lang_pred for row in predictions[4:]] == ["bb", "aa", "aa"]
    assert (
        filter_by_language(documents, identifier, 0.6, ["aa"]).collect()
        == documents.filter("doc_id = 5").collect()
    )
    assert identify_languages(make_documents(spark, []), identifier).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    identifier = fit_language_identifier(make_documents(spark, []))
    assert identify_languages(make_documents(spark, ["abc"]), identifier).collect() == [
        (0, "und", 0)
    ]
    assert (
        filter_by_language(make_documents(spark, ["abc"]), identifier, 0).collect()
        == []
    )


def test_model_respects_max_features(spark, sample_dir):
    documents = queries.read_corpus_table(spark, sample_dir, "documents")
    identifier = fit_language_identifier(
        documents, sample_bytes=50_000, max_features=2400
    )
    assert 1200 < sum(len(table.gains) for table in identifier.tables.values()) <= 2400


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > 200 and sum(is_correct) > 0.97 * len(is_correct)
