"""Detect multi-account flow patterns: pass-through payments, layering chains, cycles and split-merge flows."""

from pyspark.sql import DataFrame

from paysieve.functions.columns import all_not_null, aliased_columns, explode_rows
from paysieve.functions.dates import epoch_micros
from paysieve.functions.exact import is_most_of
from paysieve.operators.staging import filter_account_transfers, week_bucket
from paysieve.scaling.graphs import (
    strong_components,
    find_tree_roots,
    with_both_ends,
    drop_sources_and_sinks,
)
from paysieve.scaling.joins import lookup, bloom_prefilter
from paysieve.scaling.ordering import with_running_aggregates, assign_sorted_blocks
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import PAIR_KEY, WEEK_AND_CURRENCY
from paysieve.sources.scratch import checkpoint, scratch_scope


def pass_through_payments(
    payments: DataFrame, max_hours: int = 48, min_percent: int = 90
) -> DataFrame:
    """Find transfers that forward most of the sender's latest inflow in the same currency within ``max_hours``.

    Duplicate payments count as one transfer. Ties between inflows with the same timestamp are broken by largest
    amount, then by smallest sender account.
    """
    within_time_limit = f"out_datetime <= in_datetime + INTERVAL {max_hours:d} HOURS"
    with bounded_tasks(payments), scratch_scope(keep_last=True):
        paired = _with_latest_inflow(payments)
        return checkpoint(
            paired.filter(
                f"{within_time_limit} AND {is_most_of('out_amount', 'in_amount', min_percent)}"
            )
        )


def _with_latest_inflow(payments: DataFrame) -> DataFrame:
    """As-of join each transfer to its sender's latest earlier inflow in the same currency."""
    columns = (*PAIR_KEY, "transaction_datetime", "payment_currency", "amount")
    transfers = (
        filter_account_transfers(payments)
        .filter(all_not_null(*columns))
        .select(*columns)
        .distinct()
    )
    directions = [
        {
            "account": "sender_account",
            "other": "receiver_account",
            "is_inflow": "false",
        },
        {"account": "receiver_account", "other": "sender_account", "is_inflow": "true"},
    ]
    events = transfers.selectExpr(
        explode_rows(directions),
        "payment_currency",
        "transaction_datetime AS moment",
        "amount",
    )

    # Outflows sort before inflows with the same timestamp, so they only match strictly earlier inflows.
    partition_key = ["account", "payment_currency"]
    sort_columns = ["moment", "is_inflow"]
    inflow_sort_key = f"struct(-{epoch_micros('moment')} AS age, -amount AS smallness, other, moment, amount)"
    timeline = assign_sorted_blocks(events, [*partition_key, *sort_columns]).selectExpr(
        "*", f"IF(is_inflow, {inflow_sort_key}, NULL) AS inflow"
    )
    outflows = with_running_aggregates(
        timeline, partition_key, sort_columns, inflow="min"
    ).filter("NOT is_inflow")
    return outflows.selectExpr(
        *partition_key,
        "running_inflow.other AS from_account",
        "running_inflow.moment AS in_datetime",
        "running_inflow.amount AS in_amount",
        "other AS to_account",
        "moment AS out_datetime",
        "amount AS out_amount",
    )


def layering_chains(pass_throughs: DataFrame, min_hops: int = 3) -> DataFrame:
    """Return one row per maximal chain of :func:`pass_through_payments`, with its first and last transfer."""

    def build_transfer_struct(sender: str, receiver: str, direction: str) -> str:
        return (
            f"struct({sender} AS sender, {receiver} AS receiver, payment_currency, "
            f"{direction}_datetime AS moment, {direction}_amount AS amount)"
        )

    edge_columns = aliased_columns(
        vertex=build_transfer_struct("account", "to_account", "out"),
        parent=build_transfer_struct("from_account", "account", "in"),
    )
    with bounded_tasks(pass_throughs), scratch_scope(keep_last=True):
        edges = checkpoint(pass_throughs.select(*edge_columns))
        parents = edges.selectExpr("parent AS vertex").distinct()
        leaves = checkpoint(
            find_tree_roots(edges)
            .filter(f"depth + 1 >= {min_hops:d}")
            .join(parents, "vertex", "anti")
        )
    return leaves.select(
        *aliased_columns(
            origin_account="root.sender",
            last_sender_account="vertex.sender",
            final_account="vertex.receiver",
            payment_currency="vertex.payment_currency",
            hops="depth + 1",
            first_datetime="root.moment",
            last_datetime="vertex.moment",
            first_amount="root.amount",
            last_amount="vertex.amount",
            returns_to_origin="vertex.receiver = root.sender",
        )
    )


def aggregate_weekly_edges(payments: DataFrame) -> DataFrame:
    """Sum transfer amounts into a ``total`` per week, currency, sender and receiver."""
    valid_transfers = week_bucket(filter_account_transfers(payments)).filter(
        all_not_null(*WEEK_AND_CURRENCY)
    )
    return valid_transfers.groupBy(*WEEK_AND_CURRENCY, *PAIR_KEY).agg(
        *aliased_columns(total="sum(amount)")
    )


def _build_weekly_graph(payments: DataFrame) -> DataFrame:
    """Build a single graph from the weekly edges, with one vertex per account, week and currency."""
    src, dst = (
        f"struct(period_start, payment_currency, {column} AS account)"
        for column in PAIR_KEY
    )
    return checkpoint(
        aggregate_weekly_edges(payments).select(
            *aliased_columns(src=src, dst=dst), "total"
        )
    )


def round_trip_triangles(payments: DataFrame) -> DataFrame:
    """Find all three-account cycles within one week and currency, with the smallest edge total of each.

    Each cycle is enumerated only from its lowest-degree vertex, which avoids joining a hub account's incoming edges
    to its outgoing edges.
    """
    edges = checkpoint(
        drop_sources_and_sinks(_build_weekly_graph(payments)).selectExpr(
            "src",
            "dst",
            "total",
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS goes_up",
        )
    )
    out_edges = edges.filter("goes_up").selectExpr(
        "src AS pivot", "dst AS src", "total AS total_out"
    )
    in_edges = edges.filter("NOT goes_up").selectExpr(
        "dst AS pivot", "src AS dst", "total AS total_back"
    )
    cycles = lookup(
        checkpoint(lookup(out_edges, in_edges, ["pivot"], "inner")),
        edges,
        ["src", "dst"],
        "inner",
    )
    doubled_cycles = cycles.selectExpr(
        "*",
        "flatten(array_repeat(array(pivot.account, src.account, dst.account), 2)) AS walk",
    )
    rotated = doubled_cycles.selectExpr(
        "*",
        "slice(walk, CAST(array_position(walk, array_min(walk)) AS INT), 3) AS accounts",
    )
    return rotated.selectExpr(
        "pivot.period_start",
        "pivot.payment_currency",
        "accounts[0] AS account_a",
        "accounts[1] AS account_b",
        "accounts[2] AS account_c",
        "least(total_out, total, total_back) AS round_trip_amount",
    )


def _weekly_vertex_id_sql(account: str) -> str:
    """Return SQL for a string ID of an account, week and currency, which sorts and groups faster than a struct.

    The account length is appended so that a colon in an account or currency cannot cause an ID collision.
    """
    return f"concat_ws(':', {account}, string(unix_date(period_start)), payment_currency, string(length({account})))"


def circular_flow_groups(payments: DataFrame) -> DataFrame:
    """Find strongly connected components of accounts per week and currency, covering cycles of any length."""
    src, dst = map(_weekly_vertex_id_sql, PAIR_KEY)
    with bounded_tasks(payments):
        edges = checkpoint(aggregate_weekly_edges(payments)).select(
            "*", *aliased_columns(src=src, dst=dst)
        )
        members = checkpoint(strong_components(edges))
        candidate_edges = bloom_prefilter(
            edges, members.selectExpr("vertex AS src"), ["src"]
        )
        internal_edges = with_both_ends(candidate_edges, members, "component").filter(
            "src_component = dst_component"
        )
        # Every member of a component pays another, so the senders of the internal edges are exactly the members.
        by_sender = internal_edges.groupBy(
            *WEEK_AND_CURRENCY,
            *aliased_columns(account="sender_account", component="src_component"),
        )
        accounts = checkpoint(by_sender.agg(*aliased_columns(total="sum(total)")))
    group_aggs = {
        "group_id": "min(account)",
        "group_accounts": "count(*)",
        "internal_amount": "sum(total)",
    }
    groups = accounts.groupBy("component").agg(*aliased_columns(**group_aggs))
    return lookup(accounts, groups, ["component"]).select(
        *WEEK_AND_CURRENCY, "account", *group_aggs
    )


def split_merge_flows(payments: DataFrame, min_intermediaries: int = 3) -> DataFrame:
    """Find funds split across intermediaries that all pay only the same destination account in that week."""
    edges = checkpoint(aggregate_weekly_edges(payments))
    sender_stats = edges.groupBy(*WEEK_AND_CURRENCY, "sender_account").agg(
        *aliased_columns(
            payees="count(*)",
            destination_account="min(receiver_account)",
            merged="sum(total)",
        )
    )
    intermediaries = sender_stats.filter("payees = 1").withColumnRenamed(
        "sender_account", "receiver_account"
    )
    intermediary_inflows = lookup(
        edges, intermediaries, [*WEEK_AND_CURRENCY, "receiver_account"], "inner"
    )
    paths = intermediary_inflows.filter(
        "sender_account != destination_account"
    ).withColumnRenamed("sender_account", "origin_account")
    flows = paths.groupBy(
        *WEEK_AND_CURRENCY, "origin_account", "destination_account"
    ).agg(
        *aliased_columns(
            go_between_count="count(*)",
            split_amount="sum(total)",
            merged_amount="sum(merged)",
        )
    )
    return flows.filter(f"go_between_count >= {min_intermediaries:d}")
