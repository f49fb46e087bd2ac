"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every *anchor*: an at sign, a URL scheme, a pair of digits or a keyword
that precedes an identifier. Parsers run only at anchors, scanning left and right for the boundaries and validating the
candidate span. The scan is linear in the text length and needs no shuffle.
"""

import itertools
import string
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paysieve.llm import pii_parsers as parsers
from paysieve.llm.tasks import VALID_TEXT, select_id_and_text, ship_library


class Detector(NamedTuple):
    """A kind of PII, the lowercase anchors that trigger its detection, and its parser."""

    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.ParseResult | None]


def _expand_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in itertools.product(*choices)]


HEX_OR_COLON = string.digits + "abcdef:"

# Spans with the same start offset are listed in this order.
DETECTORS = (
    Detector("email", ["@"], parsers.email),
    Detector(
        "ip", _expand_combinations(string.digits, ".", string.digits), parsers.ipv4
    ),
    Detector(
        "card",
        _expand_combinations(string.digits, ["", " ", "-"], string.digits),
        parsers.card,
    ),
    Detector("phone", _expand_combinations("+", string.digits), parsers.phone),
    Detector(
        "listed_card",
        _expand_combinations(string.digits, string.digits),
        parsers.listed_card,
    ),
    Detector(
        "listed_phone", _expand_combinations("+", string.digits), parsers.listed_phone
    ),
    Detector("spelled_email", ["[at]", "(at)"], parsers.spelled_email),
    Detector(
        "ipv6", _expand_combinations(HEX_OR_COLON, ":", HEX_OR_COLON), parsers.ipv6
    ),
    Detector(
        "local_phone",
        ["tel:", "sms:", "phone:", "fax:", "mobile:"],
        parsers.local_phone,
    ),
    Detector("url_login", ["://"], parsers.url_login),
    Detector("iban", ["iban"], parsers.iban),
    Detector(
        "account",
        ["account", "account no", "account number", "acct", "ssn", "passport"],
        parsers.account,
    ),
    Detector(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        parsers.assigned_secret,
    ),
    Detector("access_key", ["akia"], parsers.access_key),
)

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton that maps each anchor to its length and detector indices."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for index, detector in enumerate(DETECTORS):
            for anchor in detector.anchors:
                _, existing_indices = self._automaton.get(anchor, (0, ()))
                self._automaton.add_word(
                    anchor, (len(anchor), (*existing_indices, index))
                )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each PII span. Each parser skips text it has already consumed."""
        # Lowercase only ASCII letters so that character offsets are preserved.
        lowercase_text = text.encode().lower().decode()
        cursors = [0] * len(DETECTORS)
        matches = []
        for last_pos, (length, detector_indices) in self._automaton.iter(
            lowercase_text
        ):
            start, end = last_pos + 1 - length, last_pos + 1
            for index in detector_indices:
                if start >= cursors[index] and (
                    result := DETECTORS[index].parse(text, start, end, cursors[index])
                ):
                    cursors[index] = result.end
                    if result.valid:
                        matches.append((result.start, index, result.end))
        return [
            (DETECTORS[index].kind, start, end) for start, index, end in sorted(matches)
        ]

    def redacted(self, text: str) -> str:
        """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the first span's placeholder."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _apply_scanner(
    spark: SparkSession, method: Callable, arrow_type: pa.DataType
) -> Column:
    """Return a column that applies a :class:`Scanner` method to each non-null ``text``."""
    ship_library(spark)

    @F.arrow_udf(from_arrow_type(arrow_type))
    def scan(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array(
            (
                method(scanner, text.as_py()) if text.is_valid else None
                for text in texts
            ),
            arrow_type,
        )

    return scan(F.expr(VALID_TEXT))


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row. A null or empty text has no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered by start. Spans of
    the same kind never overlap, as the leftmost match takes precedence; spans of different kinds may overlap.
    """
    spans = _apply_scanner(docs.sparkSession, Scanner.spans, pa.list_(SPAN_TYPE))
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns. Nulls stay null."""
    return docs.withColumn(
        "text", _apply_scanner(docs.sparkSession, Scanner.redacted, pa.string())
    )
