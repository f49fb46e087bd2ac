"""Queries that trace funds across multiple accounts."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import flows, networks
from paysieve.operators.rules import STRUCTURING, Amount
from paysieve.plans import inputs


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward most of an amount the sender recently received."""
    return flows.pass_through_payments(inputs.payments(spark, data_dir))


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains that forward funds between accounts over three or more hops."""
    return flows.layering_chains(pass_through_payments(spark, data_dir))


def round_trip_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account payment cycles within the same week and currency."""
    return flows.round_trip_triangles(inputs.payments(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected groups of accounts within the same week and currency."""
    return flows.circular_flow_groups(inputs.payments(spark, data_dir))


def split_merge_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows that fan out from one account to intermediaries and fan in to a single destination."""
    return flows.split_merge_flows(inputs.payments(spark, data_dir))


def shared_sender_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with structuring alerts that have at least three senders in common."""
    return networks.shared_sender_accounts(
        inputs.load_flagged_payments(spark, data_dir, [STRUCTURING])
    )


def approx_similar_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receiver pairs with at least three common senders and Jaccard similarity >= 0.5. No pair is missed."""
    return networks.find_similar_receivers(
        inputs.payments(spark, data_dir), min_overlap=0.5
    )


def alert_networks(
    spark: SparkSession, data_dir: str, min_amount: Amount = 1000
) -> DataFrame:
    """Find networks of accounts connected by alerted payments."""
    return networks.find_alert_networks(
        inputs.load_flagged_payments(spark, data_dir, wanted=f"amount >= {min_amount}"),
        min_amount,
    )


def funds_tracing(
    spark: SparkSession, data_dir: str, min_amount: Amount = 1000
) -> DataFrame:
    """Trace funds from alerted accounts to their possible destinations, with the earliest arrival at each."""
    return networks.funds_tracing(
        *inputs.load_payments_and_alerts(spark, data_dir), min_amount
    )


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by propagating risk downstream from alerted accounts through the payment graph."""
    return networks.propagate_alert_risk(
        *inputs.load_payments_and_alerts(spark, data_dir)
    )


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, ranked by their share of alerted accounts."""
    return networks.detect_account_communities(
        *inputs.load_payments_and_alerts(spark, data_dir)
    )
