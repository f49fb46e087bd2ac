"""Tests that corpus queries match their reference SQL statements, where available."""

from pathlib import Path

import pytest

from paysieve.llm import queries
from paysieve.plans import catalog
from tests.comparing import assert_matches_sql

STATEMENTS = catalog.load_sql_files(Path(queries.__file__).parent)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, small_data, name):
    assert (
        assert_matches_sql(
            getattr(queries, name)(spark, small_data), small_data, STATEMENTS[name]
        )
        > 0
    )
