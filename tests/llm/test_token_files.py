"""Tests for the binary token ID file format."""

import collections
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import queries, token_files
from paysieve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    pack_token_ids,
    sort_documents,
)


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    documents, offset = [], 0
    for doc_id, text in sort_documents(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        documents.append((doc_id, offset, len(ids), pack_token_ids(ids)))
        offset += len(ids)
    return documents


def write(docs, output_dir, **options):
    token_files.write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        0,
        **options,
    )
    return output_dir


@pytest.fixture(scope="module")
def corpus(odd_docs, tmp_path_factory):
    return write(
        odd_docs, tmp_path_factory.mktemp("tokens") / "odd corpus", shard_bytes=300
    )


def test_control_bytes_precede_data_and_pack_four_lengths_each():
    encoded = token_files.encode_values(np.array([255, 256, 65536, 2**32 - 1, 7]))
    assert encoded == bytes(
        [0b11_10_01_00, 0, 255, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7]
    )


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_encode_decode_round_trip(values):
    encoded = token_files.encode_values(np.array(values, np.uint32))
    assert token_files.decode_values(encoded, len(values)).tolist() == values


def test_edge_case_rows_round_trip_in_doc_id_order(spark, corpus):
    assert to_multiset(token_files.read_token_files(spark, str(corpus))) == to_multiset(
        expected_documents(EDGE_CASE_ROWS)
    )


def test_shards_decode_in_order_without_spark_and_tokens_are_ranked_by_frequency(
    corpus,
):
    ranking = np.fromfile(corpus / "ranking.bin", "<u4")
    shards = sorted(corpus.glob("shards/*.tok"))
    ids = np.concatenate(
        [
            ids
            for shard in shards
            for _, ids in token_files.read_frames(shard.read_bytes(), ranking)
        ]
    )
    assert len(shards) > 3 and ids.tobytes() == b"".join(
        row[3] for row in expected_documents(EDGE_CASE_ROWS)
    )
    token_counts = collections.Counter(ids.tolist())
    assert ranking.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.6 * len(ids)


def test_read_frames_detects_corruption(corpus):
    content = next(corpus.glob("shards/*.tok")).read_bytes()
    # Corrupt the shard in two ways: truncate it and flip a bit.
    for corrupted in (content[:-1], content[:-1] + bytes([content[-1] ^ 1])):
        with pytest.raises(ValueError, match="damaged"):
            list(
                token_files.read_frames(
                    corrupted, np.fromfile(corpus / "ranking.bin", "<u4")
                )
            )


def test_existing_corpus_is_not_overwritten(odd_docs, corpus):
    with pytest.raises(FileExistsError):
        write(odd_docs, corpus)


def test_empty_input_writes_empty_corpus(spark, no_docs, tmp_path):
    assert (
        token_files.read_token_files(spark, str(write(no_docs, tmp_path))).collect()
        == []
    )


def test_token_file_contents_returns_every_document(
    spark, tiny_data, tiny_documents, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = expected_documents(
        (document["doc_id"], document["text"]) for document in tiny_documents
    )
    assert to_multiset(queries.token_file_contents(spark, tiny_data)) == to_multiset(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )
