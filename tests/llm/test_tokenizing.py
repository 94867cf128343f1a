"""Test that encoding with the segment cache matches encoding whole texts."""

import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    read_parquet_rows,
    tokenizer_path,
)
from tillsight.llm import tokenizing
from tillsight.llm.ragged import list_array

EDGE_CASE_CHARS = list(
    "  \t\n\r\x0b\x1c\x85\xa0  　'stl.,;)<a1\xe9\xe0\xd7́Ж東\U0001f6d2"
)
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_CHARS, "<|endoftext|>", "'ll"])
    | st.characters(codec="utf-8"),
    max_size=30,
).map("".join)


def load_test_encoder(name: str = "byte_bpe_50k.json") -> tokenizing.Encoder:
    return tokenizing.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def encode_to_lists(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    return list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


@pytest.fixture(scope="module")
def byte_level():
    return load_test_encoder()


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_token_ids_match_reference_tokenizer(byte_level, texts):
    assert encode_to_lists(byte_level, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(small_data, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_SEGMENTS", 300)
    encoder = load_test_encoder()
    for (text,) in read_parquet_rows(small_data, "documents", "text"):
        assert encode_to_lists(encoder, [text]) == [reference_token_ids(text)]


def test_non_byte_level_tokenizer_encodes_whole_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_to_lists(load_test_encoder("word_bpe_49k.json"), texts) == [
        reference_token_ids(text, "word_bpe_49k.json") for text in texts
    ]


def test_words_are_cached_without_per_word_python_objects(monkeypatch):
    encoder = load_test_encoder()
    texts = [" ".join(f"word{index}" for index in range(20_000))]
    expected = [reference_token_ids(texts[0])]
    encode_to_lists(encoder, ["first words"])
    blocks_before = sys.getallocatedblocks()
    assert encode_to_lists(encoder, texts) == expected
    assert sys.getallocatedblocks() - blocks_before < 5_000

    monkeypatch.setattr(
        encoder,
        "_run_tokenizer",
        lambda _: pytest.fail("a known word was encoded again"),
    )
    assert encode_to_lists(encoder, texts) == expected
