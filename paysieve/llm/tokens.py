"""Tokenize texts into token ids, encoding each distinct word only once.

Texts are split into *chunks* at boundaries that no token can span. Each worker caches the token ids of the chunks it
has seen, so encoding a document mostly consists of copying cached ids.
"""

import functools
import itertools
import json
import os
import string
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from paysieve.llm.arrays import pack, unpack
from paysieve.llm.tasks import select_id_and_text, map_slices

# Token ids are passed between operators as a binary column of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Approximate size limit of each worker's chunk cache, and the Python overhead counted for each entry.
MEMORY_BYTES = 160 * 2**20
ENTRY_BYTES = 120

# Byte-level and word-level BPE pre-tokenizers for which the chunk boundaries below are known to be safe.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    pre_tokenizer = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    byte_level, word_level = (
        supported.items() <= pre_tokenizer.items()
        for supported in SUPPORTED_PRE_TOKENIZERS
    )
    normalizer = config.get("normalizer") or {"normalizers": []}
    preserves_word_boundaries = all(
        step["type"] in ("NFC", "Lowercase")
        or (word_level and step.get("pattern") == {"Regex": r"\s+"})
        for step in normalizer.get("normalizers", [normalizer])
    )
    plain_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        (byte_level or word_level) and preserves_word_boundaries and plain_added_tokens
    )


def _build_chunk_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of byte pairs: 1 if a chunk may start at the first byte, 2 if at the second.

    A chunk starts at the last whitespace character before a word, or at a punctuation mark that follows a letter. For
    tokenizers that split in any other way, the table is all zeros and texts are not chunked.
    """
    table = np.zeros((256, 256), np.uint8)
    if _splits_into_words(config):
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        word_starts = (
            set(range(0x21, 0x100))
            - set(MULTIBYTE_SPACE_LEAD_BYTES)
            - {token[0] for token in added_tokens}
        )
        punctuation = (
            set(string.punctuation.encode()) - set(b"'") - set(b"".join(added_tokens))
        )
        table[np.ix_(list(string.whitespace.encode()), sorted(word_starts))] = 1
        table[np.ix_(list(string.ascii_letters.encode()), sorted(punctuation))] = 2
    return table


class Encoder:
    """Caching encoder that matches the ``tokenizers`` library, without adding special tokens, truncating or padding."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Flatten the table so it can be indexed by two bytes of text read as one little-endian integer.
        self._cuts = _build_chunk_boundary_table(json.loads(source)).T.ravel()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @functools.cached_property
    def spellings(self) -> pa.Array:
        """The vocabulary's token strings, indexed by token id."""
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )

    def encode_chunks(self, chunks: Sequence[str]) -> list[list[int]]:
        """Encode uncached chunks into token ids."""
        return [
            encoding.ids
            for batch in itertools.batched(chunks, 1024)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = unpack(texts)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        boundary_types = self._cuts[byte_pairs]
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[: len(byte_pairs)] = boundary_types == 1
        # Don't start a chunk at the last byte of a text: the following word belongs to the next text.
        is_chunk_start[text_offsets - 1] = False
        is_chunk_start[1 : len(byte_pairs) + 1] |= boundary_types == 2
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)

        chunks = pc.dictionary_encode(pack(data, chunk_offsets))
        encoded_chunks = self._recall(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = unpack(
            pa.array(encoded_chunks, pa.binary()).take(chunks.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _recall(self, chunks: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self.encode_chunks([chunks[i].decode() for i in cache_misses]),
            strict=True,
        ):
            packed_ids[i] = self._known[chunks[i]] = struct.pack(f"<{len(ids)}I", *ids)
            self._known_bytes += ENTRY_BYTES + len(chunks[i]) + len(packed_ids[i])
        # Evict the newest entries first, since common words tend to be cached early.
        while self._known_bytes > MEMORY_BYTES:
            self._known_bytes -= ENTRY_BYTES + sum(map(len, self._known.popitem()))
        return packed_ids


def broadcast_encoder[E: Encoder](
    spark: SparkSession, path: str, kind: type[E] = Encoder
) -> Callable[[], E]:
    """Broadcast the tokenizer file at ``path`` and return a function that gets the current worker's encoder.

    The file is a few megabytes regardless of corpus size. Workers retain broadcast values between tasks, so the
    encoder and its cache are reused as well.
    """
    broadcast = spark.sparkContext.broadcast(
        {"source": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> E:
        if "encoder" not in broadcast.value:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = kind(broadcast.value["source"])
        return broadcast.value["encoder"]

    return get_encoder


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each row and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and binary token ``ids`` in input order, appending ``end_id`` if given."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        encoded = get_encoder().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": pack(
                *(encoded if end_id is None else append_end_id(*encoded, end_id))
            ),
        }

    return map_slices(select_id_and_text(docs), encode_batch, "doc_id long, ids binary")
