"""Trie-based byte-pair encoding (BPE), and the corresponding decoding.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix, so storing one *last token*
per prefix determines the encodings of all prefixes. That token is the only one that both ends the prefix and can
follow the preceding token without a merge across their boundary. Words with a common prefix share its states, so a
depth-first traversal of a trie of distinct words computes each state once.
"""

import json
import math
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from paysieve.llm.arrays import pack, unpack
from paysieve.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_slices,
    slice_batches,
)
from paysieve.llm.tokens import ID_TYPE, Encoder, broadcast_encoder

# The rank of a base token (not produced by a merge), and the trie key for words that end one symbol below a node.
SYMBOL_RANK = -1
ENDINGS = None

# The token pair compatibility cache is cleared when it exceeds this size.
PAIR_CACHE_SIZE = 300_000


class Vocabulary:
    """The tokens and merges of a BPE model, indexed for trie traversal."""

    def __init__(self, model: dict):
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(
                f"The model must be plain BPE, without {', '.join(unsupported)}"
            )
        ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merge_rank = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._verdicts: dict[tuple[int, int], bool] = {}

        # Keep a token only if encoding its own text produces it. ``_parts`` holds the final merge of that encoding.
        self._rank = {
            token: SYMBOL_RANK
            for text, token in ids.items()
            if self._symbols(text) == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            parts = ids[left], ids[right]
            if all(part in self._rank for part in parts) and self._stay_apart(
                *parts, until=rank
            ):
                self._rank[ids[left + right]], self._parts[ids[left + right]] = (
                    rank,
                    parts,
                )
        self._tokens = {
            text: token for text, token in ids.items() if token in self._rank
        }
        self._length = {
            token: self._symbols(text) for text, token in self._tokens.items()
        }
        self._longest = max(self._length.values())

    def _symbols(self, text: str) -> int:
        return len(text.removesuffix(self._word_end))

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether two tokens' concatenated text encodes to those tokens before any merge crosses the boundary.

        Their merges are undone in reverse order. At each step the boundary pair must rank after the merge that was
        just undone. Ties are resolved by applying the leftmost merge first.
        """
        while self._merge_rank.get((left, right), math.inf) >= until:
            if self._rank[left] > self._rank[right]:
                until = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] > SYMBOL_RANK:
                until = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _last_token(self, tail: str, suffix: str, states: list[int]) -> int:
        """Return the last token of a prefix ending in ``tail``, given the ``states`` of all shorter prefixes."""
        text = tail + suffix
        prev_index = len(states) - len(tail)
        for start in range(len(tail)):
            token = self._tokens.get(text[start:])
            if token is None:
                continue
            if prev_index + start < 0:
                return token
            pair = states[prev_index + start], token
            is_compatible = self._verdicts.get(pair)
            if is_compatible is None:
                is_compatible = self._verdicts[pair] = self._stay_apart(*pair)
            if is_compatible:
                return token
        raise ValueError(f"The vocabulary cannot spell {text!r}")

    def _spelled_back(self, last_token: int, states: list[int]) -> list[int]:
        ids = [last_token]
        end = len(states) - self._length[last_token]
        while end >= 0:
            ids.append(states[end])
            end -= self._length[states[end]]
        return ids[::-1]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Word-final symbols encode differently, so they are left out of the trie."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(ENDINGS, []).append(word)

        if len(self._verdicts) > PAIR_CACHE_SIZE:
            self._verdicts.clear()
        encodings, states = {}, []
        stack = [(trie, "", 0)]
        while stack:
            node, tail, depth = stack.pop()
            if depth:
                del states[depth - 1 :]
                states.append(self._last_token(tail, "", states))
            for word in node.pop(ENDINGS, ()):
                encodings[word] = self._spelled_back(
                    self._last_token(tail + word[-1], self._word_end, states), states
                )
            while node:
                symbol, child = node.popitem()
                stack.append((child, (tail + symbol)[-self._longest :], depth + 1))
        return encodings


class TrieEncoder(Encoder):
    """An encoder that applies BPE merges itself, using ``tokenizers`` only for normalisation and pre-tokenization."""

    def __init__(self, source: str):
        super().__init__(source)
        config = json.loads(source)
        options = ("normalized", "lstrip", "rstrip", "single_word")
        if any(token[option] for token in config["added_tokens"] for option in options):
            raise ValueError("Added tokens must be matched as they are written")
        self._vocabulary = Vocabulary(config["model"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._at_added = re.compile(f"({longest_first or '(?!)'})")
        self._normalizer, self._splitter = (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )

    def _words(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the model's alphabet, interleaved with the ids of any added tokens."""
        words: list[str | int] = []
        for part in self._at_added.split(chunk):
            if part in self._added:
                words.append(self._added[part])
            elif text := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                words += (
                    [word for word, _ in self._splitter.pre_tokenize_str(text)]
                    if self._splitter
                    else [text]
                )
        return words

    def encode_chunks(self, chunks: Sequence[str]) -> list[list[int]]:
        split = [self._words(chunk) for chunk in chunks]
        encodings = self._vocabulary.encode_words(
            {word for words in split for word in words if isinstance(word, str)}
        )
        return [
            [token for word in words for token in encodings.get(word, (word,))]
            for words in split
        ]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each text in full with the BPE file at ``tokenizer_path``, producing the same ids as ``tokenizers``.

    Returns ``doc_id`` and ``ids``, a binary column of little-endian unsigned 32-bit integers, for each input row.
    Null or empty text produces no ids. Special tokens are not added, but any that appear in the text are encoded.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, TrieEncoder)

    def encode_slice(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": pack(*encoder().encode(batch["text"])),
        }

    return map_slices(select_id_and_text(docs), encode_slice, "doc_id long, ids binary")


def _decode_ids(encoder: Encoder, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    tokens = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), encoder.spellings.take(ids)
    )
    if decoder := encoder.tokenizer.decoder:
        return pa.array((decoder.decode(row.as_py()) for row in tokens), pa.string())
    return pc.binary_join(tokens, " ")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the binary ``ids`` column into ``text``, including special tokens. Null ``ids`` are treated as empty.

    Uses the tokenizer's decoder if one is configured, and otherwise joins the tokens' vocabulary strings with spaces.
    An existing ``text`` column is replaced, and all other columns are preserved.
    """
    encoder = broadcast_encoder(encoded.sparkSession, tokenizer_path)
    input_df = encoded.drop("text")

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column(
                "text",
                _decode_ids(encoder(), *unpack(batch["ids"].fill_null(b""), ID_TYPE)),
            )

    return map_batches(
        input_df,
        decode_batches,
        StructType([*input_df.schema, StructField("text", StringType())]),
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, TrieEncoder)

    def round_trip_slice(batch: pa.RecordBatch) -> dict:
        encoded = encoder().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": pack(*encoded),
            "text": _decode_ids(encoder(), *encoded),
        }

    return map_slices(
        select_id_and_text(docs),
        round_trip_slice,
        "doc_id long, ids binary, text string",
    )
