from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tidemark.llm import bpe
from tidemark.llm.queries import (
    TOKENIZER_FILE,
    load_default_vocabulary,
    token_round_trip,
)
from tidemark.operators.staging import create_control_table

TEXT_FRAGMENTS = [
    *"aZ \n\xa0\x1c'0=-é😀",
    "aa",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TrieEncoder(vocabulary)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_token_ids_match_tokenizers_library(encoder, tokenizer, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [encode_ids(tokenizer, text) for text in texts]


def test_pre_tokenization_matches_tokenizers_library_across_unicode(encoder, tokenizer):
    texts = [
        f"a{chr(code)}1{chr(code)}!"
        for code in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    for text, words in zip(texts, encoder.split(pa.array(texts))):
        spans = (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text))
        assert words == [text[start:end] for start, end in spans]


def test_trie_stores_shared_prefixes_once():
    trie = bpe.Trie.of(pa.array(["then", "a", "the", "they", "the"]))
    assert list(zip(trie.forks, trie.branches)) == [
        (0, b"a"),
        (0, b"the"),
        (3, b"n"),
        (3, b"y"),
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_STEPS", 10)
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 10)
    small_cache_encoder = bpe.TrieEncoder(vocabulary)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            encode_ids(tokenizer, text)
        ]


def test_edge_case_documents_round_trip(spark, vocabulary, tokenizer):
    docs = documents(spark, make_edge_case_documents())
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    expected = [
        (doc_id, encode_ids(tokenizer, text), text or "")
        for doc_id, text in make_edge_case_documents()
    ]
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_handles_null_invalid_and_truncated_ids(spark, vocabulary, tokenizer):
    truncated_ids = encode_ids(tokenizer, "ok 😀")[:-1]
    rows = [(1, None), (2, [64, None, -1, 10**6, 50256]), (3, truncated_ids)]
    decoded = bpe.decode(
        create_control_table(spark, rows, "n int, token_ids array<int>"), vocabulary
    )
    expected = [(1, ""), (2, "a<|endoftext|>"), (3, tokenizer.decode(truncated_ids))]
    assert collect_sorted_rows(decoded, "n", "decoded") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_matches_tokenizers_library(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = encode_ids(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )
