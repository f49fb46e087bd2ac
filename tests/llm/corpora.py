"""Small synthetic corpora and shared test helpers."""

import collections
import random
import re
import struct

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with those the operators use internally.
CLASHING_NAMES = (
    "ids",
    "score",
    "block",
    "key",
    "spans",
    "component_id",
    "kept",
    "start",
    "length",
    "a.b",
    "place",
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, random_text(1, 60)),
    (6, random_text(1, 60)),
    (6, random_text(2, 60)),
    (7, random_text(1, 60).replace(" ", " \n")),
    (None, random_text(2, 60)),
    (None, random_text(3, 30)),
    (None, None),
    (-8, "Ünï ΣΑΣ İ 中文\xa0😀 \x00 <|endoftext|> it's"),
    (2**62, random_text(4, 30_000)),
    (9, "x" * 50_000),
    (10, "ha " * 3000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus DataFrame from ``(doc_id, text)`` rows, adding metadata and ``CLASHING_NAMES`` columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    docs_df = df.selectExpr(
        "*",
        "IF(doc_id > 3, 'en', NULL) AS lang",
        "string(NULL) AS source",
        "0L AS n_chars",
    )
    return docs_df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def sort_documents(rows) -> list[tuple]:
    """Sort ``(doc_id, text)`` rows by ID, nulls last, breaking ties by Spark's signed xxhash64 of the text."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            int.from_bytes(xxhash.xxh64_digest(row[1] or "", 42), signed=True),
        )

    return sorted(rows, key=sort_key)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def to_multiset(rows) -> collections.Counter:
    """Convert an iterable of rows or a DataFrame to a multiset for order-independent comparison."""
    return collections.Counter(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
