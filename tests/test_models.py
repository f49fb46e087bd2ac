"""Tests for model accuracy on holdout weeks, data leakage and determinism."""

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from paysieve.models import anomalies, forest, peer_groups, store, supervised
from paysieve.models.features import payment_features
from paysieve.models.readable_rules import learn_readable_rules
from paysieve.operators.alerts import detect_alerts, transaction_flags
from paysieve.operators.behaviour import account_activity_profile
from paysieve.operators.rules import BOUND_NAMES, Rule, Thresholds
from paysieve.plans import inputs
from paysieve.plans.inputs import HOLDOUT_START
from paysieve.plans.learning import queries
from paysieve.schema import LABEL_COLUMNS
from tests.building import day, payment, make_staged_payments, values
from tests.comparing import assert_same_rows, run_reference_sql

IS_HOLDOUT = f"transaction_date >= DATE'{HOLDOUT_START}'"


def area_under_roc(labels_and_scores) -> float:
    scores_pdf = pandas.DataFrame(labels_and_scores, columns=["label", "score"])
    positive_ranks = scores_pdf.score.rank()[scores_pdf.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores_pdf) - len(positive_ranks)
    )


def test_payment_risk_model_meets_holdout_auc_and_lift_targets(spark, small_data):
    scored_df = queries.payment_risk_model(spark, small_data)
    [(holdout_count,)] = run_reference_sql(
        small_data,
        f"SELECT count(*) FROM positive_amounts WHERE {IS_HOLDOUT}",
        "positive_amounts",
    )
    assert scored_df.where("risk_score BETWEEN 0 AND 1").count() == holdout_count
    ranked_df = scored_df.where("is_laundering IN (0, 1)").orderBy(F.desc("risk_score"))
    labels_and_scores = values(ranked_df, "is_laundering", "risk_score")
    assert area_under_roc(labels_and_scores) > 0.95
    labels = [label for label, _ in labels_and_scores]
    assert numpy.mean(labels[: len(labels) // 100]) >= 9 * numpy.mean(labels)


def test_duplicate_examples_collapse_into_one_weighted_row(spark):
    examples_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS size", "0 AS target"
    )
    by_partition = forest._prepare_deterministic_examples(
        examples_df, ["size"]
    ).groupBy(F.spark_partition_id().alias("task"))
    row_counts, weights = zip(
        *values(
            by_partition.agg(F.count("*").alias("n"), F.sum("weight").alias("w")),
            "n",
            "w",
        ),
        strict=True,
    )
    assert sum(weights) == 9000 and max(row_counts) < 1.2 * numpy.mean(row_counts)


def test_holdout_labels_do_not_leak_into_triage_scores(spark, tiny_data, tmp_path):
    payments_df, alerts_df = inputs.load_payments_and_alerts(spark, tiny_data)
    flipped_df = payments_df.withColumn(
        "is_laundering", F.expr(f"IF({IS_HOLDOUT}, 1 - is_laundering, is_laundering)")
    )
    scored_dfs = [
        supervised.triage_alerts(df, alerts_df, HOLDOUT_START, str(tmp_path))[0]
        for df in (payments_df, flipped_df)
    ]
    assert not scored_dfs[0].isEmpty()
    assert_same_rows(*(df.drop("is_productive").collect() for df in scored_dfs))


def test_risk_scores_are_independent_of_holdout_labels_patterns_and_row_order(
    spark, tiny_data, tmp_path
):
    payments_df = inputs.payments(spark, tiny_data)
    flipped_label = F.expr(f"IF({IS_HOLDOUT}, 1 - is_laundering, is_laundering)")
    perturbed_df = payments_df.withColumns(
        {"is_laundering": flipped_label, "transaction_pattern": F.lit("x")}
    ).repartition(3)
    scored_dfs = [
        supervised.score_payment_risk(df, HOLDOUT_START, str(tmp_path))
        for df in (payments_df, perturbed_df)
    ]
    assert_same_rows(*(df.drop("is_laundering").collect() for df in scored_dfs))


def test_saved_model_is_reused_without_refitting(spark, tiny_data, tmp_path):
    payments_df = inputs.payments(spark, tiny_data)
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path))
    expected_df = supervised.classify_typologies(
        payments_df, HOLDOUT_START, str(tmp_path)
    )
    unlabelled_df = payments_df.withColumn("transaction_pattern", F.lit(""))
    actual_df = supervised.classify_typologies(
        unlabelled_df, HOLDOUT_START, str(tmp_path), refit=False
    )
    assert_same_rows(
        *(df.drop("transaction_pattern").collect() for df in (actual_df, expected_df))
    )


def test_payment_features_do_not_leak_future_weeks(spark, tiny_data):
    payments_df = inputs.payments(spark, tiny_data)
    with_future_df = payment_features(payments_df, f"NOT {IS_HOLDOUT}")
    without_future_df = payment_features(payments_df.where(f"NOT {IS_HOLDOUT}"))
    assert_same_rows(with_future_df.collect(), without_future_df.collect())


def test_triage_ranks_productive_alerts_first(spark, small_data):
    sql = f"""
        SELECT rule_name, alerted_account, related_account, period_start, payment_currency,
          max(if(is_laundering = 1, 1, 0))
        FROM covered_payments WHERE period_start >= '{HOLDOUT_START}' GROUP BY ALL"""
    rows = queries.alert_triage_model(spark, small_data).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        run_reference_sql(small_data, sql, "covered_payments"),
    )
    assert area_under_roc([row[-2:] for row in rows]) > 0.8


def test_typology_classifier_meets_holdout_accuracy_target(spark, small_data):
    labelled_df = queries.typology_classifier(spark, small_data).where(
        "transaction_pattern != ''"
    )
    assert (
        labelled_df.selectExpr(
            "avg(int(predicted_pattern <=> transaction_pattern))"
        ).first()[0]
        > 0.65
    )


@pytest.mark.parametrize(
    "earlier",
    [[], [payment(label="1"), payment("B", amount=5, label="1")]],
    ids=["none", "one class"],
)
def test_predictions_are_constant_with_insufficient_training_data(
    spark, tmp_path, earlier
):
    payments_df = make_staged_payments(
        spark,
        [
            *earlier,
            payment(on=7, label="1"),
            payment(None, None, 9, 8, None, None, label="1"),
        ],
    )
    scores = values(
        supervised.score_payment_risk(payments_df, day(7), str(tmp_path / "risk")),
        "risk_score",
    )
    assert len(scores) == 2 and 0 <= scores[0] == scores[1] <= 1
    patterns = values(
        supervised.classify_typologies(payments_df, day(7), str(tmp_path / "patterns")),
        "predicted_pattern",
    )
    assert patterns == ["Scheme" if earlier else None] * 2


def test_peer_groups_are_compact_with_correct_centroid_distances(spark, small_data):
    sql = f"SELECT account, {', '.join(peer_groups.COUNT_COLUMNS)} FROM account_activity_profile"
    counts = run_reference_sql(small_data, sql, "account_activity_profile")
    log_counts = numpy.log1p(pandas.DataFrame(counts).set_index(0))
    scaled_features = (
        (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    ).sort_index()
    actual = (
        queries.account_peer_groups(spark, small_data)
        .toPandas()
        .set_index("account")
        .sort_index()
    )
    assert actual.index.tolist() == scaled_features.index.tolist() and set(
        actual.peer_group
    ) == set(range(8))

    centroids = scaled_features.groupby(actual.peer_group).mean().to_numpy()
    distances = numpy.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids, axis=2
    )
    assert actual.centre_distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.peer_group], abs=1e-9
    )
    assert numpy.mean(distances.argmin(axis=1) == actual.peer_group) > 0.98
    assert (actual.centre_distance**2).sum() < 0.2 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize(
    "rows",
    [[], [payment("A", "B"), payment("B", "A")]],
    ids=["no accounts", "equal accounts"],
)
def test_peer_groups_handle_too_few_accounts(spark, tmp_path, rows):
    clustered_df = peer_groups.account_peer_groups(
        account_activity_profile(make_staged_payments(spark, rows)), str(tmp_path)
    )
    assert values(clustered_df, "peer_group", "centre_distance") == [(0, 0)] * len(rows)


def test_anomaly_scores_rank_laundering_weeks_higher(spark, small_data):
    sql = f"""
        SELECT receiver_account, period_start, payment_currency, max(if(is_laundering = 1, 1, 0)) FROM week_bucket
        WHERE amount > 0 AND period_start >= '{HOLDOUT_START}' AND receiver_account || payment_currency IS NOT NULL
        GROUP BY ALL"""
    labels = {
        row[:3]: row[3] for row in run_reference_sql(small_data, sql, "week_bucket")
    }
    rows = queries.receiver_week_anomalies(spark, small_data).collect()
    assert len(rows) == len(labels)
    assert area_under_roc([(labels[row[:3]], row.anomaly_score) for row in rows]) > 0.85


@pytest.mark.parametrize("earlier", [[], [payment()]], ids=["untrained", "trained"])
def test_anomaly_detection_handles_unlabelled_data_and_unseen_currencies(
    spark, tmp_path, earlier
):
    rows = [
        *earlier,
        payment(on=7, currency="New"),
        payment("A", "S", 10**6, on=7, currency="New"),
    ]
    scored_df = anomalies.receiver_week_anomalies(
        make_staged_payments(spark, rows).drop(*LABEL_COLUMNS), day(7), str(tmp_path)
    )
    normal_score, outlier_score = values(
        scored_df.orderBy("receiver_account"), "anomaly_score"
    )
    assert -numpy.inf < normal_score < outlier_score < numpy.inf


def test_learned_rule_reproduces_reported_detection_count(spark, small_data):
    rule_row = (
        queries.learned_readable_rules(spark, small_data).orderBy("rule_name").first()
    )
    assert rule_row.test_share_of_missed > 0.2 and rule_row.test_precision > 0.05
    rule = Rule(
        rule_row.rule_name,
        rule_row.rule_text,
        Thresholds(**{name: rule_row[name] for name in BOUND_NAMES}),
    )
    assert 0 < len(rule.thresholds.bounds()) <= 3

    flags_df = inputs.load_flagged_payments(spark, small_data)
    false_negatives_df = flags_df.where(
        f"{IS_HOLDOUT} AND is_laundering = 1 AND is_alerted = 0"
    ).drop("is_alerted")
    detected_df = transaction_flags(
        false_negatives_df, detect_alerts(flags_df, [rule]), [rule]
    ).where("is_alerted = 1")
    assert detected_df.count() == rule_row.test_newly_caught


def test_no_rule_is_learned_without_false_negatives(spark):
    assert learn_readable_rules(
        make_staged_payments(spark, [payment()]).withColumn("is_alerted", F.lit(0)),
        day(7),
    ).isEmpty()
