"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def tiny_documents(tiny_data) -> list[dict]:
    return pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
