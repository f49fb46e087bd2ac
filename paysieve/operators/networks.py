"""Graph analysis of alerted accounts: connected components, shared senders, funds tracing, risk and communities."""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.operators.rules import STRUCTURING, Amount
from paysieve.operators.staging import filter_account_transfers
from paysieve.scaling.communities import modularity_communities
from paysieve.scaling.graphs import (
    symmetrize_edges,
    connected_components,
    with_both_ends,
)
from paysieve.scaling.joins import lookup, repeated_lookups, union_all
from paysieve.scaling.ordering import with_running_aggregates, assign_sorted_blocks
from paysieve.scaling.overlap import find_overlapping_pairs
from paysieve.scaling.sizing import bounded_tasks
from paysieve.sources.scratch import Checkpoint, checkpoint


def _build_payment_edges(payments: DataFrame) -> DataFrame:
    """Build one edge per sender-receiver pair, weighted by payment count."""
    pairs = filter_account_transfers(payments).groupBy(
        *aliased_columns(src="sender_account", dst="receiver_account")
    )
    return checkpoint(pairs.agg(*aliased_columns(weight="count(*)")))


def _alerted_accounts(alerts: DataFrame) -> DataFrame:
    return alerts.selectExpr("alerted_account AS account", "true AS alerted").distinct()


def find_alert_networks(flags: DataFrame, min_amount: Amount = 1000) -> DataFrame:
    """Group accounts linked by alerted payments of at least ``min_amount`` into connected components."""
    edges = _build_payment_edges(
        flags.filter(f"is_alerted = 1 AND amount >= {min_amount}")
    )
    by_vertex = symmetrize_edges(edges, "weight").groupBy(
        *aliased_columns(vertex="src")
    )
    received_counts = by_vertex.agg(
        *aliased_columns(received="sum(IF(forward, 0, weight))")
    )
    accounts = checkpoint(connected_components(edges).join(received_counts, "vertex"))
    network_aggs = {
        "network_id": "min(vertex)",
        "network_accounts": "count(*)",
        "network_receivers": "count_if(received > 0)",
        "network_payments": "sum(received)",
    }
    networks = accounts.groupBy("component").agg(*aliased_columns(**network_aggs))
    return lookup(accounts, networks, ["component"]).selectExpr(
        "vertex AS account", *network_aggs
    )


def find_similar_receivers(
    payments: DataFrame, min_shared: int = 3, min_overlap: float = 0.0
) -> DataFrame:
    """Find receiver pairs with at least ``min_shared`` common senders and ``min_overlap`` Jaccard similarity."""
    senders = filter_account_transfers(payments).selectExpr(
        "receiver_account AS owner", "sender_account AS member"
    )
    pairs = find_overlapping_pairs(senders, min_shared, min_overlap)
    return pairs.toDF("account_a", "account_b", "shared_senders", "overlap")


def shared_sender_accounts(flags: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find account pairs whose structuring alerts have at least ``min_shared`` senders in common."""
    return find_similar_receivers(flags.filter(f"{STRUCTURING.flag} = 1"), min_shared)


def funds_tracing(
    payments: DataFrame, alerts: DataFrame, min_amount: Amount = 1000
) -> DataFrame:
    """Find the earliest time funds from an alerted account could have reached each account, and from which sender.

    Each iteration follows only the outgoing payments of accounts whose arrival time just improved, until convergence.
    """
    large_payments = payments.filter(
        f"sender_account != receiver_account AND amount >= {min_amount}"
    )
    edges = checkpoint(
        large_payments.selectExpr(
            "sender_account AS account", "receiver_account", "transaction_datetime"
        )
    )
    valid_alerts = alerts.filter(
        "alerted_account IS NOT NULL AND last_transaction_datetime IS NOT NULL"
    )
    seed_accounts = valid_alerts.groupBy(
        *aliased_columns(account="alerted_account")
    ).agg(*aliased_columns(reached_at="min(last_transaction_datetime)"))
    is_improved = "coalesce(min(arrival) < min(reached_at), min(reached_at) IS NULL)"
    arrival_aggs = aliased_columns(
        reached_at="least(min(reached_at), min(arrival))",
        improved=is_improved,
        by_own_alert=f"NOT {is_improved} AND bool_or(by_own_alert)",
    )
    convergence_metrics = {"improvements": "count_if(improved)"}

    state = Checkpoint(
        seed_accounts.selectExpr("*", "true AS improved", "true AS by_own_alert"),
        **convergence_metrics,
    )
    with repeated_lookups(edges, ["account"]) as join_out_edges:
        while state.figures["improvements"]:
            frontier = state.frame.filter("improved").select("account", "reached_at")
            later_payments = join_out_edges(frontier).filter(
                "transaction_datetime > reached_at"
            )
            arrivals = later_payments.selectExpr(
                "receiver_account AS account", "transaction_datetime AS arrival"
            )
            state = state.advance(
                union_all([state.frame, arrivals])
                .groupBy("account")
                .agg(*arrival_aggs),
                **convergence_metrics,
            )

    # Resolve senders after convergence, because a sender reached late can still tie for a receiver's arrival time.
    reachable_edges = lookup(edges, state.frame, ["account"], "inner").filter(
        "transaction_datetime > reached_at"
    )
    predecessors = reachable_edges.groupBy(
        "receiver_account", "transaction_datetime"
    ).agg(*aliased_columns(sender="min(account)"))
    traced = state.frame.join(
        predecessors.toDF("account", "reached_at", "sender"),
        ["account", "reached_at"],
        "left",
    )
    return traced.selectExpr(
        "account", "reached_at", "IF(by_own_alert, NULL, sender) AS reached_from"
    )


def propagate_alert_risk(
    payments: DataFrame,
    alerts: DataFrame,
    steps: int = 20,
    damping_factor: float = 0.85,
) -> DataFrame:
    """Score accounts downstream of the alerted accounts using personalised PageRank.

    In each iteration, an account propagates ``damping_factor`` of its score along its outgoing edges. The remaining
    mass teleports to the alerted accounts. Only propagated scores are stored, as the teleport score is a scalar.
    """
    edges = _build_payment_edges(payments)
    edges_by_account = symmetrize_edges(edges, "weight").groupBy(
        *aliased_columns(account="src")
    )
    account_stats = edges_by_account.agg(
        *aliased_columns(sent="sum(IF(forward, weight, 0))")
    ).join(_alerted_accounts(alerts), "account", "left")
    accounts = Checkpoint(
        account_stats.fillna({"alerted": False}), origins="count_if(alerted)"
    )
    seed_accounts = accounts.frame.filter("alerted").select("account")
    transitions = lookup(
        edges, accounts.frame.selectExpr("account AS src", "sent"), ["src"]
    ).selectExpr("src AS account", "dst", f"{damping_factor}D * weight / sent AS share")

    def add_teleport_scores(propagated: Checkpoint) -> DataFrame:
        teleport_score = (1 - propagated.figures["mass"]) / max(
            accounts.figures["origins"], 1
        )
        return propagated.frame.unionByName(
            seed_accounts.selectExpr("account", f"{teleport_score!r}D AS score")
        )

    mass_metrics = {"mass": "coalesce(sum(score), 0)"}
    state = Checkpoint(
        seed_accounts.selectExpr("account", "0D AS score").limit(0), **mass_metrics
    )
    with repeated_lookups(checkpoint(transitions), ["account"]) as join_out_edges:
        for _ in range(steps):
            contributions = (
                join_out_edges(add_teleport_scores(state))
                .groupBy("dst")
                .agg(*aliased_columns(score="sum(score * share)"))
            )
            state = state.advance(
                contributions.withColumnRenamed("dst", "account"), **mass_metrics
            )
    scores_by_account = union_all([accounts.frame, add_teleport_scores(state)]).groupBy(
        "account"
    )
    return scores_by_account.agg(
        *aliased_columns(
            is_alerted_account="bool_or(alerted)", risk_score="coalesce(sum(score), 0)"
        )
    )


def _assign_communities(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's ``community``, its count of ``payments`` and how many are ``internal`` to the community."""
    edges = _build_payment_edges(payments)
    assignments = modularity_communities(edges)
    labelled_edges = with_both_ends(edges, assignments, "community").selectExpr(
        "*", "src_community = dst_community AS inside"
    )
    by_vertex = symmetrize_edges(labelled_edges, "weight", "inside").groupBy(
        *aliased_columns(vertex="src")
    )
    payment_counts = by_vertex.agg(
        *aliased_columns(payments="sum(weight)", internal="sum(IF(inside, weight, 0))")
    )
    members = assignments.join(payment_counts, "vertex").withColumnRenamed(
        "vertex", "account"
    )
    return checkpoint(
        members.join(_alerted_accounts(alerts), "account", "left").fillna(
            {"alerted": False}
        )
    )


def detect_account_communities(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Assign each account to a modularity-based community and rank communities by their share of alerted accounts.

    ``internal_share`` is the fraction of the members' sent and received payments that stays within the community.
    """
    with bounded_tasks(payments):
        accounts = _assign_communities(payments, alerts)

    community_aggs = {
        "community_id": "min(account)",
        "community_accounts": "count(*)",
        "alerted_accounts": "count_if(alerted)",
        "alerted_share": "count_if(alerted) / count(*)",
        "internal_share": "sum(internal) / sum(payments)",
    }
    communities = accounts.groupBy("community").agg(*aliased_columns(**community_aggs))
    sort_columns = ["falling_share", "falling_count", "community_id"]
    with_sort_keys = communities.select(
        "*",
        *aliased_columns(
            falling_share="-alerted_share", falling_count="-alerted_accounts", rank="1"
        ),
    )
    ranked = with_running_aggregates(
        assign_sorted_blocks(with_sort_keys, sort_columns), [], sort_columns, rank="sum"
    )
    return lookup(accounts, ranked, ["community"]).selectExpr(
        "account",
        "alerted AS is_alerted_account",
        *community_aggs,
        "running_rank AS community_rank",
    )
