"""Tests for multi-hop fund flows, using handwritten cases."""

import datetime

from paysieve.operators import flows, networks
from paysieve.operators.alerts import detect_alerts
from paysieve.sources.scratch import checkpoint
from tests.building import day, payment, make_staged_payments, values


def test_pass_through_compares_outflow_with_latest_inflow_only(spark):
    cases = {
        "on both bounds": [("A", 1000, 0), (None, 900, 2)],
        "largest of a tie": [
            ("B", 1000, 0),
            ("A", 1000, 0),
            ("0", 950, 0),
            (None, 950, 1),
        ],
        "same moment": [("A", 1000, 0), (None, 1000, 0)],
        "too late": [("A", 1000, 0), (None, 1000, 3)],
        "too little": [("A", 1000, 0), (None, "899.999999999", 1)],
        "hidden by a newer inflow": [("A", 1000, 0), ("B", 5, 1), (None, 1000, 2)],
    }
    rows = [
        (
            payment(sender, account, amount, day_offset)
            if sender
            else payment(account, "Z", amount, day_offset)
        )
        for account, transfers in cases.items()
        for sender, amount, day_offset in transfers
    ]
    actual = values(
        flows.pass_through_payments(make_staged_payments(spark, rows * 2)),
        "account",
        "from_account",
        "in_amount",
    )
    assert sorted(actual) == [
        ("largest of a tie", "A", 1000),
        ("on both bounds", "A", 1000),
    ]


def test_branching_chain_returns_one_row_per_leaf_with_at_least_three_hops(spark):
    hops = [
        ("A", "B", 0),
        ("B", "C", 1),
        ("B", "X", 1),
        ("C", "D", 2),
        ("C", "Y", 2),
        ("D", "A", 3),
    ]
    payments = make_staged_payments(
        spark,
        [
            payment(sender, receiver, 1000 - day_offset, day_offset)
            for sender, receiver, day_offset in hops
        ],
    )
    chains = flows.layering_chains(flows.pass_through_payments(payments))
    assert sorted(values(chains, "final_account", "hops", "returns_to_origin")) == [
        ("A", 4, True),
        ("Y", 3, False),
    ]


def test_triangle_and_its_reverse_both_start_at_smallest_account_id(spark):
    rows = [
        payment(sender, receiver, 10)
        for sender, receiver in ["BC", "CA", "AB"] * 2 + ["CB", "BA", "AC"]
    ]
    rows += [
        payment("X", "Y"),
        payment("Y", "Z"),
        payment("Z", "X", on=7),
        payment("Z", "X", currency="Other"),
    ]
    triangles = flows.round_trip_triangles(make_staged_payments(spark, rows))
    assert sorted(row[2:] for row in triangles.collect()) == [
        ("A", "B", "C", 20),
        ("A", "C", "B", 10),
    ]


def test_split_merge_intermediary_must_have_a_single_receiver(spark):
    rows = [
        payment(sender, intermediary, 100)
        for sender in ("origin", "end")
        for intermediary in "1234"
    ]
    rows += [payment(intermediary, "end", 90) for intermediary in "1234"] + [
        payment("4", "elsewhere"),
        payment("3", "3"),
    ]
    assert [
        row[2:]
        for row in flows.split_merge_flows(make_staged_payments(spark, rows)).collect()
    ] == [("origin", "end", 3, 300, 270)]


def test_funds_tracing_respects_time_order_and_prefers_earliest_arrival_to_shortest_path(
    spark,
):
    alerting_rows = [payment(sender, "R", 4000, on=1) for sender in "ABC"]
    downstream_hops = [
        ("R", "too early", 1),
        ("R", "far", 9),
        ("R", "P", 2),
        ("P", "Q", 3),
        ("Q", "far", 4),
        ("Q", "same time", 3),
    ]
    rows = [
        *alerting_rows,
        *(
            payment(sender, receiver, 1000, day_offset)
            for sender, receiver, day_offset in downstream_hops
        ),
    ]
    payments = make_staged_payments(
        spark, [*rows, payment("R", "too small", "999.99", on=5)]
    )
    traced = networks.funds_tracing(payments, checkpoint(detect_alerts(payments)))
    expected = [("R", 1, None), ("P", 2, "R"), ("Q", 3, "P"), ("far", 4, "Q")]
    assert traced.orderBy("reached_at").collect() == [
        (account, datetime.datetime.combine(day(day_offset), datetime.time(12)), sender)
        for account, day_offset, sender in expected
    ]
