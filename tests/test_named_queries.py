"""Validate each named query that has a reference SQL statement against that statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.plans import catalog
from paysieve.sources.scratch import checkpoint
from tests.comparing import STATEMENTS, assert_matches_sql
from tests.event_log import EventLogRecorder

QUERIES = catalog.discover_queries()

# These queries return no rows on the tiny dataset, so the comparison would pass trivially.
QUERIES_NEEDING_MORE_DATA = {
    "split_merge_flows",
    "shared_sender_accounts",
    "stream_payment_bursts",
}

# These queries are sensitive to ties, null keys or boundary values.
TIE_SENSITIVE_QUERIES = (
    "account_activity_profile",
    "alert_evidence",
    "alerts_with_account_profile",
    "baseline_filtered_evaluation",
    "funds_tracing",
    "pass_through_payments",
    "queue_gain_curve",
    "rolling_structuring_alerts",
    "round_trip_triangles",
    "threshold_sweep",
    "transaction_flags",
)


@pytest.fixture(scope="module")
def recording(spark) -> EventLogRecorder:
    return EventLogRecorder(spark)


@pytest.fixture(scope="module")
def results(request, spark, recording, tiny_data, small_data) -> dict:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> tuple:
        data_dir = small_data if name in QUERIES_NEEDING_MORE_DATA else tiny_data
        return checkpoint(QUERIES[name](spark, data_dir)), data_dir

    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_its_sql(results, name):
    result_df, data_dir = results[name].result()
    assert (
        assert_matches_sql(
            result_df, data_dir, catalog.build_standalone_sql(name, STATEMENTS)
        )
        > 0
    )


def test_query_plans_have_no_keyless_joins_or_python_operators(results, recording):
    assert not [
        name
        for name in recording.operators()
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", name)
    ]


@pytest.mark.parametrize("name", TIE_SENSITIVE_QUERIES)
def test_query_matches_its_sql_on_dense_data_without_broadcast_joins(
    spark, crowded_data, as_if_large, name
):
    result_df = QUERIES[name](spark, crowded_data)
    assert (
        assert_matches_sql(
            result_df, crowded_data, catalog.build_standalone_sql(name, STATEMENTS)
        )
        > 0
    )


def test_every_query_has_docstring():
    assert not [name for name, query in QUERIES.items() if not query.__doc__]
