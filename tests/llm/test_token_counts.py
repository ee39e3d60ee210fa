"""Tests that token counts match the Hugging Face tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtrail.llm import queries
from adtrail.llm.bpe import resolve_tokenizer_path
from adtrail.llm.token_counts import TokenCounter, count_tokens
from adtrail.llm.word_encoder import WordEncoder
from tests.llm.support import make_documents, random_text, with_conflicting_columns

# Synthetic fragments that combine to exercise every kind of pre-tokenization boundary.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0 　'’.!_aAsStdmé5²٣Σİß́中😀<|",
    "re",
    "ve",
    "ll",
    "the",
    "==",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_counter_matches_reference_tokenizer(path):
    counter = TokenCounter.from_file(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=600, deadline=None, derandomize=True)
    @given(TEXTS)
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, reference_token_ids(tokenizer, texts))
        )

    assert_counts_match()


def test_word_encoder_matches_reference_tokenizer():
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    encoder = WordEncoder.from_file(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=600, deadline=None, derandomize=True)
    @given(TEXTS | st.lists(st.text([chr(code_point) for code_point in range(256)])))
    def assert_encodings_match(texts):
        (ids, lengths), expected = encoder(
            pa.array(texts, pa.string())
        ), reference_token_ids(tokenizer, texts)
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_rejects_unsupported_tokenizers(path):
    with pytest.raises(ValueError):
        TokenCounter.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    with pytest.raises(ValueError):
        WordEncoder.from_file(path)


def test_handles_edge_case_rows(spark, path):
    texts = [
        None,
        "",
        " ",
        "a" * 100_001,
        random_text(0, 4000).replace(" ", ""),
        "it's<|endoftext|> so",
        "x y",
        "x y",
    ]
    ids = [0, 1, 2, 3, 4, None, 6, 6]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, texts, ids)), path
    )
    counts = map(len, reference_token_ids(Tokenizer.from_file(path), texts))
    assert counts_df.collect() == [
        (doc_id, len((text or "").encode()), n)
        for doc_id, text, n in zip(ids, texts, counts)
    ]
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_matches_reference_tokenizer_on_sample_data(
    spark, path, sample_dir, sample_documents
):
    counts = map(
        len,
        reference_token_ids(
            Tokenizer.from_file(path), [row["text"] for row in sample_documents]
        ),
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(sample_documents, counts)
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)
