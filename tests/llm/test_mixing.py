"""Tests that source mixing meets per-source targets and that samples are nested across budgets."""

import random
import re
from collections import Counter, defaultdict

import pytest

from adtrail.llm import mixing, queries
from adtrail.llm.mixing import mix_sources, plan_mix, with_source_targets
from adtrail.llm.words import WORD_PATTERN
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents, with_conflicting_columns
from tests.support import frame


def reference_targets(sizes: dict, budget: float, max_passes: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > max_passes * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, max_passes * sizes[source]
            )
    return targets


def assert_meets_targets(plan_rows: list, budget: float) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, budget, 2).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_source_targets_match_hand_computed_values(spark):
    sources = frame(
        spark,
        [("a", 10), ("B", 100), (None, 90), ("c", 0)],
        "source string, source_size long",
    )
    # Sorted by code point, B, a, c and null get weights 5, 2, 1 and 5. Of 300 words, a is capped at 20 and c at 0.
    assert {
        row.source: row.target
        for row in with_source_targets(sources, (5, 2, 1), 1.5, 2).collect()
    } == {
        "B": 140,
        "a": 20,
        "c": 0,
        None: 140,
    }
    targets_df = with_source_targets(sources, {"a": 1, None: 3}, 0.2, 4)
    assert {row.source: row.target for row in targets_df.collect()} == {
        "B": 0,
        "a": 10,
        "c": 0,
        None: 30,
    }


def test_large_buckets_are_refined_and_samples_are_nested(
    spark, monkeypatch, as_at_scale
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randrange(9),
            None,
            rng.choice(["a", "a", "a", "b", "c", None]),
            0,
        )
        for n in range(5000)
    ]
    documents = frame(spark, rows, DOCUMENTS_SCHEMA)
    small_plan, large_plan = (
        sorted(plan_mix(documents, (5, 2, 1), budget, 2).collect())
        for budget in (0.4, 0.7)
    )
    assert_meets_targets(small_plan, 0.4)
    assert_meets_targets(large_plan, 0.7)
    assert all(
        small_row.copies <= large_row.copies
        for small_row, large_row in zip(small_plan, large_plan)
    )
    mixed = mix_sources(documents.repartition(7), (5, 2, 1), 0.7, 2)
    assert Counter(row.doc_id for row in mixed.collect()) == {
        row.doc_id: row.copies for row in large_plan if row.copies
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, "a"),
        (1, "", "empty"),
        (None, "a\xa0b\tc", None),
        (3, "w " * 200_000, "a"),
    ]
    rows += [(4, "x y", "b")] * 2
    documents = with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string, source string")
    )
    plan_df = plan_mix(documents, (1,), 5, 2)
    expected = [
        (0, 0, 0),
        (1, 0, 0),
        (None, 2, 4),
        (3, 200_000, 400_000),
        (4, 2, 4),
        (4, 2, 4),
    ]
    assert Counter(plan_df.select("doc_id", "size", "taken").collect()) == Counter(
        expected
    )
    mixed = mix_sources(documents, {"b": 1}, 5, 2)
    assert mixed.collect() == documents.filter("source = 'b'").collect() * 2


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), (5, 2, 1), 1.5, 2).collect() == []


def test_meets_targets_on_sample_data(spark, sample_dir, sample_documents):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        row["doc_id"]: len(re.findall(WORD_PATTERN, row["text"]))
        for row in sample_documents
    }
    assert {row.doc_id: row.size for row in plan_rows} == sizes
    assert_meets_targets(plan_rows, 1.5)
