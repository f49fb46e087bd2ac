"""Queries that run the corpus operators on the ``documents`` and ``pages`` tables with production parameters.

Each query returns a compact summary of every document, with hashes in place of text and token ids, so that two runs can
be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm import bpe
from paysieve.llm.exact_dedup import find_duplicates
from paysieve.llm.jaccard_join import near_duplicate_components
from paysieve.llm.language import identify_language, learn_profiles
from paysieve.llm.packing import split_into_pieces, pack_pieces
from paysieve.llm.pii import find_pii
from paysieve.llm.substring_dedup import remove_repeats
from paysieve.llm.token_files import read_token_files, write_token_files
from paysieve.llm.tokens import ID_TYPE, resolve_tokenizer_path
from paysieve.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from paysieve.sources.scratch import new_scratch_path
from paysieve.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SEQUENCE_LENGTH = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 0

# PII types that are detected by format alone, without a context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from the data directory."""
    return read_table(spark, data_dir, "documents")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(documents(spark, data_dir), tokenizer_path).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the spans in ``BASE_KINDS``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_pii(documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {BASE_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of 0.85 or more on four-word shingles."""
    return near_duplicate_components(
        documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a hash of the remaining text."""
    return remove_repeats(documents(spark, data_dir), window=20).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return find_duplicates(documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out of training to measure accuracy."""
    docs = documents(spark, data_dir)
    holdout_expr = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"
    predictions = identify_language(
        docs, learn_profiles(docs.filter(f"NOT {holdout_expr}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        documents(spark, data_dir), tokenizer_path, SEQUENCE_LENGTH, SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_LENGTH
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and a checksum of its token ids."""
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(
        documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to language models trained on the rules' verdicts."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )
