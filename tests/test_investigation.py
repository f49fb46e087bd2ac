"""Tests for outputs with no reference SQL: case narratives, the review sample, risk scores and communities."""

import collections

import pytest
from pyspark.sql import functions as F

from paysieve.operators import investigation, networks
from paysieve.operators.alerts import detect_alerts
from paysieve.plans.investigation import queries as investigation_queries
from paysieve.plans.networks import queries as network_queries
from paysieve.sources.scratch import checkpoint
from tests.building import SCREENED_WEEK, payment, make_staged_payments, values
from tests.comparing import assert_same_rows, run_reference_sql

PAIR_COUNTS = """
    SELECT sender_account, receiver_account, count(*) FROM positive_amounts
    WHERE sender_account <> receiver_account GROUP BY ALL"""


def alerted_accounts(data_dir: str) -> set[str]:
    return {
        account
        for (account,) in run_reference_sql(
            data_dir, "SELECT alerted_account FROM unified_alerts", "unified_alerts"
        )
    }


def test_narrative_summarises_case_facts(spark):
    rows = [*SCREENED_WEEK, payment("D", "R", 500, sender_bank_location_raw="There")]
    rows += [payment(sender, "R", 4000, on=14, currency=None) for sender in "ABC"]
    payments = make_staged_payments(spark, rows)
    narratives = investigation.build_case_narratives(
        payments, checkpoint(detect_alerts(payments))
    )
    assert values(narratives.orderBy("case_no"), "narrative") == [
        "Account R raised 1 structuring alert and 1 smurfing alert over 1 week, from 2024-01-01 to 2024-01-07. "
        "A large weekly sum was split across several senders. "
        "1 sender made small payments on several days of one week. "
        "In Old crown it received 10,500.00 in 6 payments from 4 senders; the largest was 2,000.00. "
        "Account A sent the most, 57% of the sum. 1 payment came from a bank in another location. "
        "This is its first case.",
        "Account R raised 1 structuring alert over 1 week, from 2024-01-15 to 2024-01-21. "
        "A large weekly sum was split across several senders. "
        "No payment can be linked to it, because a sender or currency is missing. It has 1 earlier case.",
    ]


def test_every_case_gets_one_narrative(spark, crowded_data):
    expected = run_reference_sql(
        crowded_data,
        "SELECT alerted_account, case_start FROM alert_cases",
        "alert_cases",
    )
    narratives = investigation_queries.case_narratives(spark, crowded_data).filter(
        "NOT contains(narrative, 'null')"
    )
    assert_same_rows(values(narratives, "alerted_account", "case_start"), expected)


def test_review_sample_is_stratified_by_currency_and_amount_band(spark, small_data):
    sql = """
        SELECT payment_currency, CASE WHEN amount > 10000 THEN 'high' WHEN amount > 5000 THEN 'middle' ELSE 'low' END,
          list((transaction_date, transaction_datetime, sender_account, receiver_account, amount))
        FROM transaction_flags WHERE is_alerted = 0 AND amount > 0 AND payment_currency IS NOT NULL GROUP BY ALL"""
    samples_by_stratum = collections.defaultdict(list)
    for row in investigation_queries.unalerted_review_sample(
        spark, small_data
    ).collect():
        samples_by_stratum[row[:2]].append(row)
    for currency, band, population in run_reference_sql(
        small_data, sql, "transaction_flags"
    ):
        sample, sample_size = samples_by_stratum.pop((currency, band)), min(
            100, len(population)
        )
        assert sorted(row[2:5] for row in sample) == [
            (n + 1, len(population), len(population) / sample_size)
            for n in range(sample_size)
        ]
        assert collections.Counter(row[5:] for row in sample) <= collections.Counter(
            population
        )
        for *_, cutoff in sample[::10]:
            cdf_values = [
                sum(row[-1] <= cutoff for row in rows) / len(rows)
                for rows in (sample, population)
            ]
            assert abs(cdf_values[0] - cdf_values[1]) < 0.2
    assert not samples_by_stratum


def test_sampling_draws_duplicates_independently_is_deterministic_and_ignores_labels(
    spark,
):
    rows = [payment("copied")] * 600 + [payment(str(i)) for i in range(1200)]
    flags = make_staged_payments(spark, rows).withColumn("is_alerted", F.lit(0))
    sample = investigation.sample_unalerted_payments(flags, per_stratum=300).collect()
    assert 70 < sum(row.sender_account == "copied" for row in sample) < 130
    relabelled = flags.withColumn("is_laundering", F.lit(1)).repartition(3)
    assert_same_rows(
        investigation.sample_unalerted_payments(relabelled, per_stratum=300).collect(),
        sample,
    )


def test_risk_propagation_matches_reference_personalised_pagerank(spark, crowded_data):
    edges = run_reference_sql(crowded_data, PAIR_COUNTS, "positive_amounts")
    accounts = {account for *pair, _ in edges for account in pair}
    seeds = alerted_accounts(crowded_data) & accounts
    out_weight = collections.Counter()
    for sender, _, count in edges:
        out_weight[sender] += count
    scores = {account: (account in seeds) / len(seeds) for account in accounts}
    for _ in range(20):
        restart_mass = sum(
            score * (0.15 if out_weight[account] else 1)
            for account, score in scores.items()
        )
        next_scores = {
            account: (account in seeds) * restart_mass / len(seeds)
            for account in accounts
        }
        for sender, receiver, count in edges:
            next_scores[receiver] += 0.85 * scores[sender] * count / out_weight[sender]
        scores = next_scores
    expected = [(account, account in seeds, score) for account, score in scores.items()]
    assert_same_rows(
        network_queries.alert_risk_propagation(spark, crowded_data).collect(), expected
    )


def test_risk_returns_to_seeds_from_dangling_nodes_and_is_zero_without_alerts(
    spark, as_if_large
):
    payments = make_staged_payments(spark, [*SCREENED_WEEK, payment("R", "end")])
    alerts = checkpoint(detect_alerts(payments))
    scores = networks.propagate_alert_risk(payments, alerts, steps=2).filter(
        "risk_score > 0"
    )
    assert_same_rows(
        scores.collect(), [("R", True, 1 - 0.85 * 0.15), ("end", False, 0.85 * 0.15)]
    )
    assert set(
        values(
            networks.propagate_alert_risk(payments, alerts.limit(0), steps=1),
            "risk_score",
        )
    ) == {0}


def test_communities_cover_all_accounts_with_high_modularity_and_correct_metrics(
    spark, tiny_data
):
    edges = run_reference_sql(tiny_data, PAIR_COUNTS, "positive_amounts")
    alerted = alerted_accounts(tiny_data)
    rows = network_queries.account_communities(spark, tiny_data).collect()
    membership = {row.account: row.community_id for row in rows}
    assert sorted(row.account for row in rows) == sorted(
        {account for *pair, _ in edges for account in pair}
    )

    volume = collections.Counter()
    internal_volume = collections.Counter()
    for sender, receiver, count in edges:
        for account in (sender, receiver):
            volume[membership[account]] += count
            internal_volume[membership[account]] += count * (
                membership[sender] == membership[receiver]
            )
    assert (
        internal_volume.total() / volume.total()
        - sum((vol / volume.total()) ** 2 for vol in volume.values())
        > 0.3
    )

    ranked = sorted(
        {row[2:]: row for row in rows}.values(), key=lambda row: row.community_rank
    )
    assert [row.community_rank for row in ranked] == list(range(1, len(volume) + 1))
    assert [row.alerted_share for row in ranked] == sorted(
        (row.alerted_share for row in ranked), reverse=True
    )
    for row in ranked:
        members = {
            account
            for account, community_id in membership.items()
            if community_id == row.community_id
        }
        assert row[2:5] == (min(members), len(members), len(members & alerted))
        assert row.internal_share == pytest.approx(
            internal_volume[row.community_id] / volume[row.community_id]
        )
