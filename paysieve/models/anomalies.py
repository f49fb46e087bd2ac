"""Unsupervised anomaly detection for weekly inflows."""

import datetime

from pyspark.sql import DataFrame

from paysieve.functions.columns import all_not_null, aliased_columns
from paysieve.operators.behaviour import RECEIVER_WEEK
from paysieve.operators.staging import rule_input
from paysieve.scaling.joins import lookup
from paysieve.schema import PAIR_KEY
from paysieve.sources.scratch import checkpoint
from paysieve.sources.tables import StoredTable

# Weekly measures checked for unusually high values: total amount, average payment and amount from new senders.
MEASURES = {
    "log_total": "log1p(double(total_amount))",
    "log_average": "log1p(double(total_amount) / transaction_count)",
    "log_from_new_senders": "log1p(coalesce(double(from_new_senders), 0))",
}

# Number of training weeks at which a currency's own statistics get the same weight as the overall statistics.
PRIOR_WEEKS = 20
MIN_DEVIATION = 0.1


def _compute_weekly_measures(payments: DataFrame) -> DataFrame:
    valid_payments = rule_input(payments).filter(all_not_null(*RECEIVER_WEEK))
    pair_weeks = valid_payments.groupBy("sender_account", *RECEIVER_WEEK).agg(
        *aliased_columns(payments="count(*)", total="sum(amount)")
    )
    first_week = (
        f"min(period_start) OVER (PARTITION BY {', '.join(PAIR_KEY)}, payment_currency)"
    )
    receiver_weeks = pair_weeks.selectExpr(
        "*", f"period_start = {first_week} AS is_new"
    ).groupBy(*RECEIVER_WEEK)
    totals = aliased_columns(
        transaction_count="sum(payments)",
        total_amount="sum(total)",
        from_new_senders="sum(IF(is_new, total, NULL))",
    )
    return receiver_weeks.agg(*totals).select("*", *aliased_columns(**MEASURES))


def _fit(weekly_measures: DataFrame) -> DataFrame:
    """Compute each measure's mean and standard deviation per currency, plus an overall row flagged ``is_overall``."""
    return weekly_measures.rollup("payment_currency").agg(
        *aliased_columns(
            is_overall="grouping(payment_currency) = 1",
            weeks="count(*)",
            **{f"mean_{name}": f"round(avg({name}), 6)" for name in MEASURES},
            **{
                f"deviation_{name}": f"round(stddev_pop({name}), 6)"
                for name in MEASURES
            },
        )
    )


def _score(weekly_measures: DataFrame, model: DataFrame) -> DataFrame:
    overall_stats = model.filter("is_overall").first()
    currency_weight = f"coalesce(weeks / (weeks + {PRIOR_WEEKS}), 0)"

    def shrink_to_prior(statistic: str, default: float) -> str:
        prior = f"{overall_stats[statistic] if overall_stats else default!r}D"
        return f"({prior} + {currency_weight} * coalesce({statistic} - {prior}, 0))"

    z_scores = (
        f"({name} - {shrink_to_prior(f'mean_{name}', 0.0)}) / greatest({shrink_to_prior(f'deviation_{name}', 1.0)}, {MIN_DEVIATION}D)"
        for name in MEASURES
    )
    score_expr = f"({' + '.join(z_scores)}) / {len(MEASURES)} AS anomaly_score"
    with_stats = lookup(weekly_measures, model, ["payment_currency"])
    return with_stats.selectExpr(
        *RECEIVER_WEEK, "transaction_count", "total_amount", score_expr
    )


def receiver_week_anomalies(
    payments: DataFrame,
    first_scored_day: datetime.date,
    model_dir: str,
    refit: bool = True,
) -> DataFrame:
    """Fit per-currency baselines on weekly inflows before ``first_scored_day`` and score the weeks from that day on.

    ``anomaly_score`` is the mean z-score of the ``MEASURES`` against the baseline. Statistics for a rare or unseen
    currency are shrunk towards the overall statistics of all currencies. With ``refit=False``, the previously stored
    statistics are used.
    """
    in_scoring_period = f"period_start >= DATE'{first_scored_day}'"
    model = StoredTable(payments.sparkSession, model_dir)
    weekly_measures = _compute_weekly_measures(payments)
    if refit:
        weekly_measures = checkpoint(weekly_measures)
        model.replace(_fit(weekly_measures.filter(f"NOT {in_scoring_period}")))
    return _score(weekly_measures.filter(in_scoring_period), model.read())
