"""Chunked encoding produces exactly the same tokens as encoding the full text."""

import os
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm.queries import token_counts
from aeromart.llm.token_counts import count_tokens, load_tokenizer, encode_in_chunks
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, edge_case_documents, random_text, stored_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

# Fragments that tokenize differently when split, or that are longer than the chunk overlap.
TEXT_FRAGMENTS = [
    *[
        "a",
        "the",
        " ",
        "  ",
        "\n",
        "'s",
        "'ll",
        "'",
        "7",
        "!?",
        "İ",
        "ß",
        "ΟΔΟΣ",
        "😀",
        "漢字",
    ],
    *[
        "e\u0301",
        "\u0323\u0301" * 30,
        "\u1100\u1161\u11a8",
        "<|endoftext|>",
        "<|end",
        "\x00",
    ],
    *["x" * 150, " " * 150, "." * 150, "1234567890" * 9, "\u00a0", "\u2003"],
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str):
    return load_tokenizer(tokenizer_file(name))


def encode_full_text(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=120),
    chunk=st.integers(40, 200),
    overlap=st.integers(1, 80),
)
def test_chunked_encoding_matches_full_text_encoding(name, parts, chunk, overlap):
    text = "".join(parts)
    token_chunks = encode_in_chunks(tokenizer(name), text, chunk, overlap)
    assert [token for tokens in token_chunks for token in tokens] == encode_full_text(
        name, text
    )


def test_overlap_expands_only_where_needed():
    text = f"{random_text(1, 2_000)} {'x' * 5_000} {random_text(2, 4_000)}"
    token_chunks = list(encode_in_chunks(tokenizer(WORDS), text, 500, 80))
    assert [token for tokens in token_chunks for token in tokens] == encode_full_text(
        WORDS, text
    )
    assert (
        len(token_chunks) > 50
        and sum(len(tokens) > 600 for tokens in token_chunks) == 1
    )


@pytest.mark.parametrize(
    ("name", "drops_spaces"), [(WORDS, True), (WORDS, False), (BYTES, False)]
)
def test_counts_tokens_in_edge_case_rows(spark, name, drops_spaces):
    rows = [
        *edge_case_documents(),
        *enumerate(TEXT_FRAGMENTS),
        (100, " ".join(TEXT_FRAGMENTS)),
        (101, "".join(TEXT_FRAGMENTS) * 3),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("size", "n_tokens")
    counts_df = count_tokens(
        docs_df, tokenizer_file(name), chunk_chars=1_000, drops_spaces=drops_spaces
    )
    assert counts_df.columns == docs_df.columns
    expected = [(row[0], len(encode_full_text(name, row[1]))) for row in rows]
    assert_same_rows(rows_of(counts_df, "doc_id", "n_tokens"), expected)


def test_handles_batch_of_only_long_texts_and_empty_table(spark):
    for rows in ([(1, random_text(1, 5_000))], []):
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_file(WORDS), drops_spaces=True
        )
        assert rows_of(counts_df, "n_tokens") == [
            (len(encode_full_text(WORDS, row[1])),) for row in rows
        ]


def test_rejects_drops_spaces_for_space_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="depend on spaces"):
        count_tokens(documents(spark, []), tokenizer_file(BYTES), drops_spaces=True)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected = [
        (
            key,
            len(text.encode()),
            count := len(encode_full_text(WORDS, text)),
            count > 2048,
        )
        for key, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(rows_of(token_counts(spark, sample_dir)), expected)
