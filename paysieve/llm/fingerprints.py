"""Order MinHash fingerprints, computed with built-in Spark array functions and no shuffle.

A k-mer is a sequence of ``k`` consecutive words. Each is tagged with its occurrence index so that repeats are
distinct. For each of several permutations, the smallest few tagged k-mers are selected, sorted by position in the
text and hashed as a tuple. Two texts match on a tuple only if they share its k-mers *in the same order*, which relates
the signature to edit distance (Marçais, DeBlasio, Pandey and Kingsford, 2019).

The permutations are rotations of a single hash: permutation ``j`` starts at fraction ``j / size`` of the hash ring.
All permutations can therefore reuse one sort of the text's k-mers.
"""

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split words longer than 16 characters so that languages written without spaces also produce k-mers.
WORD_PATTERN = r"[^\x20\x09-\x0D]{1,16}"

# Each k-mer is packed into an integer sort key: a 31-bit hash in the high bits and its text position in the low bits.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
HASH_MASK = 2**63 - 1 - POSITION_MASK

DIGITS_PER_TUPLE = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _indices(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _pack_key(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(HASH_MASK).bitwiseOR(position)


def _unpack_hash(key: Column) -> Column:
    return F.shiftright(key, POSITION_BITS)


def _unpack_position(key: Column) -> Column:
    return key.bitwiseAND(POSITION_MASK)


def _hash_with_occurrence_index(keys: Column) -> Column:
    """Rehash each repeated k-mer in the sorted ``keys`` with its occurrence index."""

    def get_occurrence_index(key: Column, index: Column) -> Column:
        """Count the preceding equal k-mers, using binary search to avoid scanning the run."""

        def search_step(acc: Column, bit: Column) -> Column:
            candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                _unpack_hash(F.get(keys, index - candidate)) == _unpack_hash(key),
                candidate,
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(index).cast("int"), F.lit(0), F.lit(-1)),
            F.lit(0),
            search_step,
        )

    def rehash_if_repeated(key: Column, index: Column) -> Column:
        rehashed = _pack_key(
            F.xxhash64(_unpack_hash(key), get_occurrence_index(key, index)),
            _unpack_position(key),
        )
        return F.when(
            _unpack_hash(F.get(keys, index - 1)) == _unpack_hash(key), rehashed
        ).otherwise(key)

    return F.transform(keys, rehash_if_repeated)


@dataclasses.dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``size`` tuples, each containing ``tuple_length`` k-mers of ``k`` words."""

    k: int = 2
    tuple_length: int = 2
    size: int = 64

    def _kmers(self, words: Column) -> Column:
        def build_kmer_key(position: Column) -> Column:
            return _pack_key(
                F.xxhash64(*(F.get(words, position + step) for step in range(self.k))),
                position,
            )

        return F.transform(
            _indices(F.greatest(F.size(words) - self.k + 1, F.lit(1))), build_kmer_key
        )

    def _tuples(self, keys: Column) -> Column:
        """Compute the hexadecimal hash of each permutation's tuple from the sorted, occurrence-indexed k-mers."""

        def count_permutations_up_to(index: Column) -> Column:
            """Count the permutations that start at or before the key at ``index``."""
            count = (
                F.shiftright(
                    _unpack_hash(F.get(keys, index)) * self.size, 63 - POSITION_BITS
                ).cast("int")
                + 1
            )
            return F.coalesce(count, F.when(index < 0, 0).otherwise(self.size))

        def hash_tuple(start: Column) -> Column:
            selected = (
                keys[(start + step) % F.size(keys)] for step in range(self.tuple_length)
            )
            members = (
                F.struct(
                    _unpack_position(key).alias("place"),
                    _unpack_hash(key).alias("kmer"),
                )
                for key in selected
            )
            in_text_order = F.sort_array(F.array(*members))["kmer"]
            digits = F.hex(
                F.shiftrightunsigned(
                    F.xxhash64(in_text_order), 64 - 4 * DIGITS_PER_TUPLE
                )
            )
            return F.lpad(digits, DIGITS_PER_TUPLE, "0")

        def repeat_hash_per_permutation(index: Column) -> Column:
            n_permutations = count_permutations_up_to(index) - count_permutations_up_to(
                index - 1
            )
            return F.when(
                n_permutations > 0, F.repeat(hash_tuple(index), n_permutations)
            )

        # Permutations that start after the last key wrap around to the first.
        return F.transform(_indices(F.size(keys) + 1), repeat_hash_per_permutation)

    def fingerprint(self, text: Column) -> Column:
        """Return the signature of the full text as ``8 * size`` hexadecimal digits.

        A text with fewer than ``k`` words forms a single k-mer. Null, empty and blank texts share a signature.
        """
        words = F.regexp_extract_all(
            F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
        )
        indexed_kmers = _let(
            F.sort_array(_let(words, self._kmers)), _hash_with_occurrence_index
        )
        return F.lower(
            F.array_join(_let(F.sort_array(indexed_kmers), self._tuples), "")
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate similarity from two fingerprints as the fraction (0 to 1) of k-mers shared in the same order.

        A tuple matches only if all its k-mers do, so this is the ``tuple_length``-th root of the tuple match rate.
        """
        width = DIGITS_PER_TUPLE // 2

        def count_matches(pair: Column) -> Column:
            def is_match(index: Column) -> Column:
                left_hash, right_hash = (
                    F.substring(pair[side], index * width + 1, width) for side in (0, 1)
                )
                return left_hash == right_hash

            return F.size(F.filter(_indices(F.lit(self.size)), is_match))

        return F.pow(
            _let(F.array(F.unhex(left), F.unhex(right)), count_matches) / self.size,
            1 / self.tuple_length,
        )


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row. Equal texts have equal fingerprints; null is treated as empty."""
    return docs.select("doc_id", sketch.fingerprint(F.col("text")).alias("fingerprint"))
