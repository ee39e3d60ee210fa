"""Tests that each corpus pipeline stage handles its injected cases and leaves clean documents unchanged."""

from collections import Counter

import corpus_pipeline
from adtrail.llm.frames import settle
from tests.llm.support import DOCUMENTS_SCHEMA, random_text, with_conflicting_columns
from tests.support import frame

# Alphabets for two synthetic languages.
FIRST, SECOND = "abcdefghijkl", "nopqrstuvwxy"


def collect_stage_results(spark, documents) -> list[list]:
    results, columns = [], documents.columns
    for _, stage in corpus_pipeline.STAGES:
        assert documents.columns == columns
        documents = settle(stage(spark, documents, "unused"))
        results.append(documents.collect())
    return results


def test_stages_handle_injected_and_edge_case_documents(spark):
    clean = {
        doc_id: random_text(doc_id, 150, FIRST if doc_id % 2 else SECOND)
        for doc_id in range(60)
    }
    passage = random_text(100, 51, FIRST)
    prefixes = [random_text(seed, 80, FIRST) for seed in (101, 102)]
    rejected = {
        61: None,
        63: "",
        65: "123 456",
        67: f"{random_text(103, 99, FIRST)} {random_text(104, 99, SECOND)}",
    }
    duplicates = {71: clean[1], 73: clean[3] + " abc", None: clean[5]}
    overlapping = {
        81: f"{prefixes[0]}1{passage}",
        83: f"{prefixes[1]}2{passage}",
        85: passage,
    }
    texts = (
        clean
        | rejected
        | duplicates
        | overlapping
        | {91: random_text(105, 20_000, FIRST)}
    )
    labels = {doc_id: "aa" if doc_id % 2 else "bb" for doc_id in clean}
    rows = [
        (doc_id, text, labels.get(doc_id), ["x", "y", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    documents = with_conflicting_columns(
        frame(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
    )

    language_filtered, deduplicated, trimmed, mixed, packed = collect_stage_results(
        spark, documents
    )
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [0, *texts.keys() - rejected.keys()]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*clean, *overlapping, 91]
    assert {row.doc_id: row.text for row in trimmed} == clean | {
        81: f"{prefixes[0]}1",
        83: f"{prefixes[1]}2",
        91: texts[91],
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(trimmed) and set(copy_counts.values()) == {1, 2}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_input_returns_no_rows(spark):
    assert collect_stage_results(spark, frame(spark, [], DOCUMENTS_SCHEMA)) == [[]] * 5


def test_deduplicates_and_retains_most_sample_documents(
    spark, sample_dir, sample_documents
):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
