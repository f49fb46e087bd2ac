"""Prepare a training corpus: filter by language, remove exact and near duplicates, redact PII, and pack sequences.

Every stage takes the session, the output of the previous stage, and the data directory. All but the last preserve
the input schema. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import exact_dedup, jaccard_join, language, packing, pii, queries
from paysieve.llm.tokens import resolve_tokenizer_path
from paysieve.session import build_session
from paysieve.sources.scratch import Checkpoint, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from the labelled documents, and drop texts that match no profile or have no letters."""
    return language.filter_known_languages(docs, language.learn_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null is treated as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and blank texts never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return pii.redact_pii(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and assign each chunk of ``ids`` a position in a sequence."""
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    chunks = packing.split_into_pieces(
        docs, tokenizer_path, queries.SEQUENCE_LENGTH, queries.SEQUENCE_END_ID
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage."""
    docs = queries.documents(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            checkpoint = Checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Clean the documents of a data folder, and write one row of token ids for each training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the sequences"
    )
    options = parser.parse_args(arguments)
    with scratch_scope():
        packing.assemble_sequences(run(build_session(), options.data)).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
