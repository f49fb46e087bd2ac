"""Tests for trie-based byte-pair encoding, using the tokenizers library as the reference."""

import functools
import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from paysieve.llm import bpe, queries, tokens
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, pack_token_ids

TOKENIZER_FILES = (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0　̸\x00aΣİé'.,<=1😀",
    *(
        "  ",
        "\n\n",
        "the",
        "é",
        "'s",
        "'re",
        "!!",
        "|>",
        "中文",
        "</w>",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


@functools.cache
def encoder(kind: type[tokens.Encoder], name: str) -> tokens.Encoder:
    return kind(Path(tokens.resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def assert_matches_reference_tokenizer(
    text_encoder: tokens.Encoder, texts: list[str]
) -> None:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in text_encoder.tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("kind", [tokens.Encoder, bpe.TrieEncoder])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(kind, name, texts):
    assert_matches_reference_tokenizer(encoder(kind, name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_whitespace_is_not_split_at_end_of_text_or_before_special_token(name):
    assert_matches_reference_tokenizer(
        encoder(tokens.Encoder, name), ["a\n\n", "b", "c\n\n<|endoftext|>", "d  \xa0e"]
    )


def test_encoding_matches_reference_for_every_vocabulary_token():
    trie_encoder = encoder(bpe.TrieEncoder, queries.WORD_TOKENIZER)
    assert_matches_reference_tokenizer(
        trie_encoder,
        [token.removesuffix("</w>") for token in trie_encoder.tokenizer.get_vocab()],
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_for_random_merges_over_small_alphabet(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b", " "], []
    while len(merges) < 15:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    tokenizer_json = Tokenizer(
        models.BPE({text: token_id for token_id, text in enumerate(vocab)}, merges)
    ).to_str()
    texts = ["".join(rng.choices("aab ", k=rng.randrange(25))) for _ in range(200)]
    assert_matches_reference_tokenizer(bpe.TrieEncoder(tokenizer_json), texts)


def test_shared_prefix_state_is_computed_once(monkeypatch):
    vocabulary = bpe.Vocabulary(
        {"type": "BPE", "vocab": {"a": 0, "b": 1, "ab": 2}, "merges": ["a b"]}
    )
    calls = []
    original_last_token = vocabulary._last_token
    monkeypatch.setattr(
        vocabulary,
        "_last_token",
        lambda *args: calls.append(1) or original_last_token(*args),
    )
    assert vocabulary.encode_words(["ababa", "ababb"]) == {
        "ababa": [2, 2, 0],
        "ababb": [2, 2, 1],
    }
    assert len(calls) == len("abab") + 2


def test_encoder_evicts_cached_chunks_to_stay_within_memory_limit(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 10 * tokens.ENTRY_BYTES)
    text_encoder = encoder(tokens.Encoder, queries.BYTE_TOKENIZER)
    assert_matches_reference_tokenizer(
        text_encoder, [text or "" for _, text in EDGE_CASE_ROWS]
    )
    assert len(text_encoder._known) <= 10


def test_rejects_non_bpe_models():
    tokenizer = Tokenizer(models.WordLevel({"a": 0}, "a"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.Vocabulary(json.loads(tokenizer.to_str())["model"])


def test_round_trip_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    path = tokens.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(odd_docs, path), path).select("doc_id", "text")
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.decode(bpe.encode(no_docs, path), path).count() == 0
    assert (
        bpe.decode(odd_docs.selectExpr("text", "binary(NULL) AS ids"), path)
        .first()
        .text
        == ""
    )


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, tiny_data, tiny_documents
):
    tokenizer = encoder(tokens.Encoder, queries.WORD_TOKENIZER).tokenizer
    expected = []
    for document in tiny_documents:
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, tiny_data)) == to_multiset(
        expected
    )
