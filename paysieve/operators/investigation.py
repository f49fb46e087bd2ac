"""Investigation support: alert evidence, cases, narratives, the queue gain curve and review sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import all_not_null, sql_literal, aliased_columns
from paysieve.functions.dates import week_end
from paysieve.operators.alerts import alert_tables, covered_payments, transaction_flags
from paysieve.operators.evaluation import LABEL_COUNTS
from paysieve.operators.reporting import with_queue_position
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import positive_amounts, week_bucket, drop_labels
from paysieve.operators.tallies import materialize_summaries_and_alerts
from paysieve.scaling.joins import lookup, lookup_many, union_all
from paysieve.scaling.ordering import (
    with_running_aggregates,
    assign_sorted_blocks_with_duplicates,
)
from paysieve.schema import ALERT_KEY, MONEY_TYPE, PAYMENT_COLUMNS
from paysieve.sources.scratch import checkpoint

CASE_KEY = ("alerted_account", "case_no")

# Inclusive upper bounds of the amount bands that stratify the review sample; anything above is 'high'.
AMOUNT_BANDS = {"low": 5000, "middle": 10000}


def queue_gain_curve(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute cumulative gains from reviewing the top 1 to 100 percent of the queue. Tied alerts share a depth."""
    summaries, alerts = materialize_summaries_and_alerts(payments, rules)
    depth_sql = "CAST(100 * (queue_position - 1) DIV queue_length + 1 AS INT) AS depth"
    queued_alerts = checkpoint(
        with_queue_position(alerts).selectExpr(*ALERT_KEY, depth_sql)
    )
    summaries_with_depth = lookup_many(
        summaries, alert_tables(queued_alerts, rules, "depth")
    )

    # Keep alert keys only for summaries with illicit payments, so all others aggregate into a few rows.
    flag_columns = [rule.flag for rule in rules]
    hit_exprs = {
        f"{rule.flag}_hit": f"IF(illicit > 0 AND {rule.flag} > 0, struct({', '.join(rule.group_key)}), NULL)"
        for rule in rules
    }
    sum_aggs = {column: f"sum({column})" for column in LABEL_COUNTS}
    label_counts = checkpoint(
        summaries_with_depth.groupBy(*flag_columns, *aliased_columns(**hit_exprs)).agg(
            *aliased_columns(**sum_aggs)
        )
    )
    productive_alerts = (
        label_counts.select(flag, hit)
        .dropna()
        .distinct()
        .selectExpr(f"{flag} AS depth", "1 AS productive")
        for flag, hit in zip(flag_columns, hit_exprs, strict=True)
    )
    gains = union_all(
        [
            payments.sparkSession.sql("SELECT explode(sequence(1, 100)) AS depth"),
            queued_alerts.selectExpr("depth", "1 AS reviewed"),
            label_counts.selectExpr(
                f"least(101, {', '.join(flag_columns)}) AS depth", *LABEL_COUNTS
            ),
            *productive_alerts,
        ]
    )
    count_columns = ("reviewed", "productive", *LABEL_COUNTS)
    depth_counts = gains.groupBy("depth").agg(
        *aliased_columns(
            **{column: f"coalesce(sum({column}), 0)" for column in count_columns}
        )
    )
    exploded = depth_counts.selectExpr("*", "explode(sequence(1, 100)) AS depth_pct")
    cumulative_sums = {
        column: f"sum(IF(depth <= depth_pct, {column}, 0))" for column in count_columns
    }
    return exploded.groupBy("depth_pct").agg(
        *aliased_columns(
            reviewed_alerts=cumulative_sums["reviewed"],
            productive_alerts=cumulative_sums["productive"],
            alerted_transactions=cumulative_sums["payments"],
            true_positives=cumulative_sums["illicit"],
            precision=f"try_divide({cumulative_sums['illicit']}, {cumulative_sums['illicit']} + {cumulative_sums['normal']})",
            recall=f"try_divide({cumulative_sums['illicit']}, sum(illicit))",
        )
    )


def alert_evidence(
    payments: DataFrame, alerts: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return each alert's payments, numbered chronologically, with a running total of their positive amounts."""
    evidence_columns = ("transaction_datetime", "amount", "sender_account")
    # Sort by each column's null indicator first to get NULLS LAST ordering.
    sort_columns = [
        name for column in evidence_columns for name in (f"{column}_missing", column)
    ]
    evidence = covered_payments(drop_labels(payments), alerts, rules).selectExpr(
        *ALERT_KEY,
        *evidence_columns,
        *(f"{column} IS NULL AS {column}_missing" for column in evidence_columns),
    )
    blocks = assign_sorted_blocks_with_duplicates(evidence, [*ALERT_KEY, *sort_columns])
    increments = blocks.selectExpr(
        "*", "1L AS lines", f"greatest(amount, CAST(0 AS {MONEY_TYPE})) AS total"
    )
    return with_running_aggregates(
        increments, ALERT_KEY, sort_columns, lines="sum", total="sum"
    ).selectExpr(
        *ALERT_KEY,
        "running_lines AS sequence_no",
        "transaction_datetime",
        "sender_account",
        "amount",
        "running_total",
    )


def _assign_case_numbers(alerts: DataFrame) -> DataFrame:
    """Assign a ``case_no`` to each week in which an account has an alert. Window partitions hold one row per week."""
    key = ("alerted_account", "period_start")
    window_spec = "PARTITION BY alerted_account ORDER BY period_start"
    weeks = alerts.filter(all_not_null(*key)).select(*key).distinct()
    gaps = weeks.selectExpr(
        *key, f"datediff(period_start, lag(period_start) OVER ({window_spec})) AS gap"
    )
    return gaps.selectExpr(
        *key, f"sum(IF(gap = 7, 0, 1)) OVER ({window_spec}) AS case_no"
    )


def alert_cases(alerts: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Group an account's alerts from consecutive weeks into one case, across all rules and currencies."""
    case_alerts = lookup(
        alerts,
        _assign_case_numbers(alerts),
        ["alerted_account", "period_start"],
        "inner",
    )
    period_aggs = {
        "case_start": "min(period_start)",
        "case_end": week_end("max(period_start)"),
        "case_weeks": "datediff(max(period_start), min(period_start)) DIV 7 + 1",
    }
    alert_aggs = {
        **{
            f"{rule.name.lower()}_count": f"count_if(rule_name = '{rule.name}')"
            for rule in rules
        },
        "related_accounts": "count(DISTINCT related_account)",
        "currencies": "sort_array(collect_set(payment_currency))",
    }
    cases = case_alerts.groupBy(*CASE_KEY).agg(
        *aliased_columns(**period_aggs, **alert_aggs)
    )
    return cases.select("alerted_account", *period_aggs, "case_no", *alert_aggs)


def _format_count(count: str, noun: str) -> str:
    return f"concat(format_number({count}, 0), ' {noun}', IF({count} = 1, '', 's'))"


def _format_money(amount: str) -> str:
    return f"format_number(round({amount}, 2), 2)"


def _describe_case_inflows(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one text summary per case and currency of the payments covered by the case's alerts."""
    flags = transaction_flags(positive_amounts(drop_labels(payments)), alerts)
    alerted_payments = week_bucket(flags.filter("is_alerted = 1")).withColumnRenamed(
        "receiver_account", "alerted_account"
    )
    case_payments = lookup(
        alerted_payments,
        _assign_case_numbers(alerts),
        ["alerted_account", "period_start"],
        "inner",
    )
    sender_stats = case_payments.groupBy(
        *CASE_KEY, "payment_currency", "sender_account"
    ).agg(
        *aliased_columns(
            payments="count(*)",
            total="sum(amount)",
            largest="max(amount)",
            abroad="count_if(sender_bank_location != receiver_bank_location)",
        )
    )
    currency_stats = sender_stats.groupBy(*CASE_KEY, "payment_currency").agg(
        *aliased_columns(
            payments="sum(payments)",
            senders="count(sender_account)",
            total="sum(total)",
            largest="max(largest)",
            abroad="sum(abroad)",
            top="max(IF(sender_account IS NULL, NULL, struct(total, sender_account)))",
        )
    )
    inflow_sentence = (
        f"format_string('In %s it received %s in %s from %s; the largest was %s.', payment_currency, "
        f"{_format_money('total')}, {_format_count('payments', 'payment')}, {_format_count('senders', 'sender')}, {_format_money('largest')})"
    )
    top_sender_sentence = (
        "IF(senders > 1, format_string('Account %s sent the most, %.0f%% of the sum.', top.sender_account, "
        "100 * CAST(top.total / total AS DOUBLE)), NULL)"
    )
    cross_border_sentence = f"IF(abroad > 0, concat({_format_count('abroad', 'payment')}, ' came from a bank in another location.'), NULL)"
    descriptions = currency_stats.selectExpr(
        "*",
        f"concat_ws(' ', {inflow_sentence}, {top_sender_sentence}, {cross_border_sentence}) AS passage",
    )
    sorted_descriptions_sql = (
        "sort_array(collect_list(struct(-payments, payment_currency, passage))).passage"
    )
    return descriptions.groupBy(*CASE_KEY).agg(
        *aliased_columns(
            covered_payments="sum(payments)", passages=sorted_descriptions_sql
        )
    )


def build_case_narratives(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build a short, strictly factual narrative for each case raised by the standard rules, without using labels."""
    count_columns = {
        rule.name.lower(): f"{rule.name.lower()}_count" for rule in STANDARD_RULES
    }
    alert_phrases = ", ".join(
        f"IF({column} > 0, {_format_count(column, f'{name} alert')}, NULL)"
        for name, column in count_columns.items()
    )
    earlier_cases = _format_count("case_no - 1", "earlier case")
    sentences = [
        f"format_string('Account %s raised %s over %s, from %s to %s.', alerted_account, concat_ws(' and ', {alert_phrases}), "
        f"{_format_count('case_weeks', 'week')}, CAST(case_start AS STRING), CAST(case_end AS STRING))",
        "IF(structuring_count > 0, 'A large weekly sum was split across several senders.', NULL)",
        f"IF(related_accounts > 0, concat({_format_count('related_accounts', 'sender')}, "
        "' made small payments on several days of one week.'), NULL)",
        "coalesce(passages, array('No payment can be linked to it, because a sender or currency is missing.'))",
        f"IF(case_no = 1, 'This is its first case.', concat('It has ', {earlier_cases}, '.'))",
    ]
    cases = alert_cases(alerts).join(
        _describe_case_inflows(payments, alerts), list(CASE_KEY), "left"
    )
    return cases.selectExpr(
        *CASE_KEY,
        "case_start",
        "case_end",
        f"{' + '.join(count_columns.values())} AS alert_count",
        "coalesce(covered_payments, 0) AS covered_payments",
        f"concat_ws(' ', {', '.join(sentences)}) AS narrative",
    )


def sample_unalerted_payments(
    flags: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, label-blind random sample of unalerted payments, stratified by currency and amount band.

    Each row gets an exponential waiting time and the smallest are selected. Exact duplicates are indistinguishable,
    so their times are generated together as order statistics: with n copies left, the next gap has rate n. For
    ``per_stratum`` up to 1,000, Spark applies the limit within each task before shuffling by stratum.
    """
    stratum_key = ["payment_currency", "amount_band"]
    band_clauses = " ".join(
        f"WHEN amount <= {limit} THEN {sql_literal(band)}"
        for band, limit in AMOUNT_BANDS.items()
    )
    population = positive_amounts(flags).filter(
        "is_alerted = 0 AND payment_currency IS NOT NULL"
    )
    duplicate_counts = population.groupBy(*PAYMENT_COLUMNS).agg(
        *aliased_columns(copies="count(*)")
    )
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in PAYMENT_COLUMNS)
    distinct_payments = checkpoint(
        duplicate_counts.selectExpr(
            "*", f"CASE {band_clauses} ELSE 'high' END AS amount_band"
        )
    )

    def build_exponential_gap_sql(copy_no: str) -> str:
        uniform = f"(shiftrightunsigned(xxhash64({seed:d}, {copy_no}, {hash_inputs}), 11) + 0.5D) / {2**53}"
        return f"-ln({uniform}) / (copies - {copy_no} + 1)"

    def limit_per_stratum(df: DataFrame) -> DataFrame:
        stratum_window = f"PARTITION BY {', '.join(stratum_key)} ORDER BY waiting_time, {', '.join(PAYMENT_COLUMNS)}"
        return df.selectExpr(
            "*", f"row_number() OVER ({stratum_window}) AS draw_no"
        ).filter(f"draw_no <= {per_stratum:d}")

    candidates = limit_per_stratum(
        distinct_payments.selectExpr(
            "*", f"{build_exponential_gap_sql('1L')} AS waiting_time"
        )
    ).selectExpr(
        *distinct_payments.columns,
        "draw_no AS pile_no",
        f"explode(sequence(1L, least(copies, {per_stratum:d}))) AS copy_no",
    )
    duplicate_window = (
        f"PARTITION BY {', '.join(stratum_key)}, pile_no ORDER BY copy_no"
    )
    sample = limit_per_stratum(
        candidates.selectExpr(
            "*",
            f"sum({build_exponential_gap_sql('copy_no')}) OVER ({duplicate_window}) AS waiting_time",
        )
    )
    stratum_sizes = distinct_payments.groupBy(*stratum_key).agg(
        *aliased_columns(stratum_size="sum(copies)")
    )
    return sample.join(stratum_sizes, stratum_key).selectExpr(
        *stratum_key,
        "draw_no",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum:d}) AS sample_weight",
        *(column for column in PAYMENT_COLUMNS if column not in stratum_key),
    )
