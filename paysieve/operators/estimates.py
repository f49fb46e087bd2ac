"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import (
    all_not_null,
    sql_literal,
    aliased_columns,
    explode_rows,
)
from paysieve.operators.staging import filter_account_transfers, rule_input
from paysieve.scaling.joins import lookup, union_all
from paysieve.schema import MONEY_TYPE, PAIR_KEY, WEEK_AND_CURRENCY
from paysieve.sources.scratch import Checkpoint, checkpoint

# A HyperLogLog sketch with 2^bits registers has a standard error of 1.04 / sqrt(2^bits): 0.8% and 1.6%.
FINE_SKETCH_BITS = 14
COARSE_SKETCH_BITS = 12

PERCENTILES = (25, 50, 75, 95, 99)

# The relative rank error is at most 1 / accuracy + 1 / (2 * slices), which is 0.07%.
QUANTILE_ACCURACY = 5000
QUANTILE_SLICES = 1000

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
TRACKED_ACCOUNTS = 10_000

# For low-cardinality keys, partial sketches are merged per shard first so that no single task receives them all.
NUM_SHARDS = 256


def _hll_sketch(
    *columns: str, where: str = "true", bits: int = FINE_SKETCH_BITS
) -> str:
    """Return SQL for an HLL sketch of non-null values, hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(IF({where} AND {all_not_null(*columns)}, xxhash64({', '.join(columns)}), NULL), {bits})"


def _merged_estimate(sketch: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"pmod(spark_partition_id(), {NUM_SHARDS}) AS shard")


def approx_dataset_profile(payments: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers, accounts and pairs per currency with one scan and a small shuffle."""
    sender_sketch, receiver_sketch = (_hll_sketch(column) for column in PAIR_KEY)
    by_shard = _with_shard_id(payments).groupBy("payment_currency", "shard")
    sketches = by_shard.agg(
        *aliased_columns(
            payments="count(*)",
            senders=sender_sketch,
            receivers=receiver_sketch,
            pairs=_hll_sketch(*PAIR_KEY),
        )
    )
    return sketches.groupBy("payment_currency").agg(
        *aliased_columns(
            total_transactions="sum(payments)",
            approx_senders=_merged_estimate("senders"),
            approx_receivers=_merged_estimate("receivers"),
            approx_accounts=_merged_estimate("hll_union(senders, receivers)"),
            approx_pairs=_merged_estimate("pairs"),
        )
    )


def _amounts_and_weekly_totals(payments: DataFrame) -> DataFrame:
    valid_payments = rule_input(payments).filter("payment_currency IS NOT NULL")
    pair_week_key = [*PAIR_KEY, *WEEK_AND_CURRENCY]
    weekly_totals = valid_payments.groupingSets(
        [pair_week_key, pair_week_key[1:]], *pair_week_key
    ).agg(
        *aliased_columns(
            measure_name="IF(grouping(sender_account) = 0, 'pair_week_total', 'receiver_week_total')",
            amount="sum(amount)",
        )
    )
    measures = union_all(
        [weekly_totals, valid_payments.selectExpr("*", "'amount' AS measure_name")]
    )
    return measures.selectExpr(
        "measure_name", "payment_currency", "amount", "double(amount) AS number"
    )


def _weighted_slices(measures: DataFrame, group_key: Sequence[str]) -> Checkpoint:
    """Compute each shard's equal-frequency bin medians (``middles``), which are mergeable unlike Spark's sketch."""
    quantiles_sql = ", ".join(
        f"{(i + 0.5) / QUANTILE_SLICES}D" for i in range(QUANTILE_SLICES)
    )
    shard_summaries = (
        _with_shard_id(measures)
        .groupBy(*group_key, "shard")
        .agg(
            *aliased_columns(
                weight="count(*)",
                middles=f"percentile_approx(number, array({quantiles_sql}), {QUANTILE_ACCURACY})",
                too_long=f"count_if(number >= 1e6 AND NOT try_cast(number AS {MONEY_TYPE}) <=> amount)",
            )
        )
    )
    return Checkpoint(shard_summaries, too_long="sum(too_long)")


def approx_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of payment amounts and weekly totals per currency, to guide threshold selection.

    Every result is an observed value. The sketch uses doubles, so if any value loses precision in the cast, a second
    pass joins the results back to the original decimals.
    """
    group_key = ["measure_name", "payment_currency"]
    measures = _amounts_and_weekly_totals(payments)
    slices = _weighted_slices(measures, group_key)
    by_value = slices.frame.selectExpr(
        *group_key, "weight", "explode(middles) AS number"
    ).groupBy(*group_key, "number")
    partition_clause = f"PARTITION BY {', '.join(group_key)}"
    cumulative_weights = by_value.agg(
        *aliased_columns(weight="sum(weight)")
    ).selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY number) AS so_far",
        f"sum(weight) OVER ({partition_clause}) AS total",
    )
    candidates = cumulative_weights.withColumn(
        "percentile_no", F.explode(F.lit(list(percentiles)))
    ).filter("100D * so_far >= double(percentile_no) * total")
    quantiles = candidates.groupBy(*group_key, "percentile_no").agg(
        *aliased_columns(
            value_count=f"max(total) DIV {QUANTILE_SLICES}", number="min(number)"
        )
    )
    output_columns = [*group_key, "percentile_no", "value_count"]
    if not slices.figures["too_long"]:
        return quantiles.selectExpr(
            *output_columns, f"CAST(number AS {MONEY_TYPE}) AS approx_value"
        )
    matched = lookup(measures, checkpoint(quantiles), [*group_key, "number"], "inner")
    return matched.groupBy(*output_columns).agg(
        *aliased_columns(approx_value="min(amount)")
    )


def approx_heavy_accounts(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all accounts that send or receive at least ``min_share`` of payments, and none below 80% of that share."""
    cutoff = 0.9 * min_share
    # Null occupies one slot in the sketch, regardless of its frequency.
    top_k = math.ceil(1 / cutoff) + 1
    max_items_tracked = max(TRACKED_ACCOUNTS, 40 * top_k)
    roles = ("sender", "receiver")
    shard_aggs, merge_aggs = {}, {}
    for role in roles:
        count_column = f"{role}_rows"
        top_k_column = f"{role}_top"
        shard_aggs |= {
            count_column: f"count({role}_account)",
            top_k_column: f"approx_top_k_accumulate({role}_account, {max_items_tracked})",
        }
        merge_aggs |= {
            count_column: f"sum({count_column})",
            top_k_column: f"approx_top_k_estimate(approx_top_k_combine({top_k_column}), {top_k})",
        }
    shard_sketches = (
        _with_shard_id(payments).groupBy("shard").agg(*aliased_columns(**shard_aggs))
    )
    # Group by a constant so empty input yields no rows; a global aggregate would produce an unsized sketch.
    merged_sketches = shard_sketches.groupBy(F.lit("all shards")).agg(
        *aliased_columns(**merge_aggs)
    )
    unpivot_roles_sql = explode_rows(
        {
            "account_role": sql_literal(role),
            "role_transactions": f"{role}_rows",
            "top": f"{role}_top",
        }
        for role in roles
    )
    candidates = merged_sketches.selectExpr(unpivot_roles_sql).selectExpr(
        "*", "inline(top) AS (account, approx_transactions)"
    )
    heavy_hitters = candidates.filter(
        f"account IS NOT NULL AND approx_transactions >= {cutoff}D * role_transactions"
    )
    return heavy_hitters.select(
        "account_role", "account", "role_transactions", "approx_transactions"
    )


def approx_rolling_active_accounts(flags: DataFrame, days: int = 28) -> DataFrame:
    """Estimate active and alerted accounts over the trailing ``days``. Each payment enters only one daily sketch."""
    sender_sketch, receiver_sketch = (_hll_sketch(column) for column in PAIR_KEY)
    by_day = flags.filter("transaction_date IS NOT NULL").groupBy("transaction_date")
    daily_sketches = by_day.agg(
        *aliased_columns(
            payments="count(*)",
            active=f"hll_union({sender_sketch}, {receiver_sketch})",
            alerted=_hll_sketch("receiver_account", where="is_alerted = 1"),
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1:d})) AS age"
    )
    windows = exploded.groupBy(
        *aliased_columns(window_end="date_add(transaction_date, age)")
    ).agg(
        *aliased_columns(
            newest="min(age)",
            transaction_count="sum(payments)",
            approx_active_accounts=_merged_estimate("active"),
            approx_alerted_accounts=_merged_estimate("alerted"),
        )
    )
    return windows.filter("newest = 0").drop("newest")


def approx_two_hop_reach(payments: DataFrame) -> DataFrame:
    """Estimate the distinct accounts within two hops upstream of each receiver, including the receiver itself.

    Each account propagates one sketch of its senders to its receivers, so the cost is linear in the number of edges
    rather than the number of paths through a hub.
    """
    edges = checkpoint(
        filter_account_transfers(payments)
        .select(*PAIR_KEY)
        .distinct()
        .toDF("sender", "account")
    )
    sender_sketch = _hll_sketch("sender", bits=COARSE_SKETCH_BITS)
    senders = edges.selectExpr("sender AS account").distinct()
    second_hop_sketches = (
        lookup(edges, senders, ["account"], "semi")
        .groupBy("account")
        .agg(*aliased_columns(second_hop=sender_sketch))
    )
    edges_with_sketches = lookup(
        edges, second_hop_sketches.withColumnRenamed("account", "sender"), ["sender"]
    )
    first_hop_sketch = (
        f"hll_union({sender_sketch}, {_hll_sketch('account', bits=COARSE_SKETCH_BITS)})"
    )
    estimate = f"hll_sketch_estimate(hll_union({first_hop_sketch}, hll_union_agg(second_hop), true))"
    reach_aggs = aliased_columns(
        direct_senders="count(*)", approx_reach=f"greatest(count(*) + 1, {estimate})"
    )
    return edges_with_sketches.groupBy("account").agg(*reach_aggs)
