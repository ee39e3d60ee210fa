"""Tests that scores from sharded, quantised tries match a reference Kneser-Ney model."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrail.llm import elias_fano, parcels, queries
from adtrail.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from adtrail.llm.words import WORD_PATTERN
from tests.llm.support import (
    make_documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import frame


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [
        b"",
        b"",
        *re.findall(WORD_PATTERN.encode(), (text or "").encode().lower()),
        b"",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts: list[str | None]):
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.words = Counter(trigram[2] for trigram in trigrams)
        self.counts = Counter(trigrams)
        self.counts.update(trigram[1:] for trigram in set(trigrams))
        self.tokens = len(trigrams)
        self.totals = Counter()
        self.kinds = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        backoff = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (max(self.counts[ngram] - 0.9, 0) + 0.9 * self.kinds[ngram[:-1]] * backoff)
            / total
            if total
            else backoff
        )

    def assert_scores(self, row, trigrams: list[tuple]) -> None:
        assert (row.n_tokens, row.n_known) == (
            len(trigrams),
            sum(ngram[2] in self.words for ngram in trigrams),
        )
        base_score, score = (
            sum(math.log10(self.probability(ngram[-order:])) for ngram in trigrams)
            for order in (1, 3)
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.05 + 0.004 * len(trigrams))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 60) | st.integers(0, 2**20) | st.integers(0, 2**62), max_size=150
    )
)
def test_elias_fano_round_trips_values_and_finds_successors(values):
    values = np.array(sorted(values), np.int64)
    sequence = elias_fano.EliasFanoSequence(elias_fano.encode(values))
    targets = np.concatenate([values, values + 1, [0, 2**62]])
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets)) and np.array_equal(
        is_equal, np.isin(targets, values)
    )


def test_elias_fano_encoding_is_compact():
    assert elias_fano.encode(np.arange(0, 64 * 10_000, 64)).nbytes * 8 < 8.1 * 10_000


def test_multi_hop_shuffle_routes_records_to_destinations(spark):
    rng = np.random.default_rng(0)
    shuffler = parcels.RecordShuffler(destinations=20, fan_out=3)
    records = np.array(
        [
            rng.integers(20, size=500),
            rng.integers(-(2**63), 2**63, 500),
            np.arange(500) + 2**24 - 9,
        ]
    )
    routes, packed = shuffler.pack(records[0], records[1:])
    assert len(routes) == 3
    received = []
    for row in shuffler.forward(
        frame(spark, list(zip(routes.tolist(), packed.to_pylist())), parcels.SCHEMA)
    ).collect():
        received += [
            (row.route, *record[1:]) for record in parcels.unpack(row.parcel).T.tolist()
        ]
    assert sorted(received) == sorted(map(tuple, records.T.tolist()))


def test_sharded_model_matches_reference_with_frequent_and_rare_words(spark, tmp_path):
    rng = random.Random(0)
    words = random_words(0, 300)
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " of the ".join(" ".join(rng.choices(words, weights, k=9)) for _ in range(3))
        for _ in range(200)
    ]
    model_dir = str(tmp_path / "a model")
    model = train_language_model(
        make_documents(spark, texts[:150]), model_dir, shard_tokens=150, listed_words=40
    )
    assert model.layout().shards > 30 and len(model.layout().spreads) > 5
    reference = ReferenceModel(texts[:150])
    scored = score_documents(make_documents(spark, texts), LanguageModel(model.folder))
    for row, text in zip(sorted(scored.collect()), texts, strict=True):
        reference.assert_scores(row, extract_trigrams(text))
    assert sum(
        reference.probability((b"of", b"the", word))
        for word in [*reference.words, b"?"]
    ) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_language_model(make_documents(spark, texts), model_dir)


@pytest.mark.parametrize("learned", [0, 1, 7])
def test_handles_edge_case_rows(spark, learned):
    texts = [
        None,
        "",
        " \t",
        "É é A a\xa0b\x0bc",
        random_text(0, 50_000, "ab"),
        "x y",
        "x y",
    ]
    ids = [0, 1, -2, None, 4, 5, 5]
    model = train_language_model(
        with_conflicting_columns(make_documents(spark, texts[:learned])),
        shard_tokens=20_000,
    )
    scored = score_documents(
        with_conflicting_columns(make_documents(spark, texts, ids)), model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(set(ids))
    reference = ReferenceModel(texts[:learned])
    for row in scored:
        doc_texts = [text for doc_id, text in zip(ids, texts) if doc_id == row.doc_id]
        reference.assert_scores(
            row, [trigram for text in doc_texts for trigram in extract_trigrams(text)]
        )
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_handles_empty_shards(spark):
    model = train_language_model(make_documents(spark, ["a"] * 6), shard_tokens=1)
    text = random_text(0, 60) + " a"
    ReferenceModel(["a"] * 6).assert_scores(
        score_documents(make_documents(spark, [text]), model).first(),
        extract_trigrams(text),
    )


def test_scores_match_reference_on_sample_data(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    scored = queries.document_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        reference.assert_scores(row, extract_trigrams(texts[row.doc_id]))
    assert sum(
        row.score > row.base_score for row in scored if row.held_out
    ) > 0.9 * len(held_out_ids)
