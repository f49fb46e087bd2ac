"""Stage-level and end-to-end tests for the corpus pipeline. The email address in the test data is fictitious."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paysieve.llm import queries
from paysieve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    pack_token_ids,
    random_text,
)

IDS_WITH_LETTERS = [4, 5, 6, 6, 6, 7, None, None, -8, 2**62, 9, 10]
EXPECTED_RETAINED_IDS = {
    "exact_dedup": [1, 3, 4, 5, 6, 6, None, -8, 2**62, 9, 10],
    "ngram_jaccard_join": [1, 2, 3, 4, 6, 6, None, None, -8, 2**62, 9, 10],
    "pii": [1, 2, 3, None, *IDS_WITH_LETTERS],
}


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    base_text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (10, base_text),
        (11, base_text.replace(" ", "\n")),
        (12, f"{base_text} w1"),
        (13, "#$% 42"),
        (14, f"{other_text} a@b.org"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    retained_texts = {10: base_text, 14: f"{other_text} [EMAIL]"}
    expected = [
        (doc_id, pack_token_ids([*tokenizer.encode(text).ids, 1]), 0)
        for doc_id, text in retained_texts.items()
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids", "sequence_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_stage_preserves_schema_and_retains_expected_edge_case_rows(
    spark, odd_docs, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in EXPECTED_RETAINED_IDS[name]
    )


def test_language_stage_retains_labelled_edge_case_rows_with_letters(spark, odd_docs):
    labelled_df = odd_docs.withColumn("lang", odd_docs.text.substr(1, 1))
    result_df = corpus_pipeline.keep_known_languages(spark, labelled_df, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in IDS_WITH_LETTERS
    )


def test_invalid_utf8_passes_through_pipeline_as_replacement_character(spark, tmp_path):
    # The last byte of the text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat('a fine text', string(X'FF')) AS text, 'en' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"])
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
        .encode("a fine text\N{REPLACEMENT CHARACTER}")
        .ids
    )
    assert spark.read.parquet(f"{tmp_path}/sequences").collect() == [
        (0, pack_token_ids([*ids, 1]), [1], [0])
    ]


def test_empty_corpus_produces_no_chunks(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
