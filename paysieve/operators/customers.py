"""Customer profile history (SCD Type 2), and point-in-time checks of payments and alerts against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import all_not_null, aliased_columns
from paysieve.functions.parsing import strip
from paysieve.operators.staging import positive_amounts
from paysieve.scaling.joins import lookup, lookup_many
from paysieve.schema import ALERT_KEY, MONEY_TYPE
from paysieve.sources.scratch import checkpoint

VERSION_KEY = ("account", "valid_from")
PROFILE_FIELDS = (
    "record_id",
    "segment",
    "risk_rating",
    "declared_currency",
    "declared_monthly_inflow",
)


def clean_records(records: DataFrame) -> DataFrame:
    """Trim the account and currency of customer records so that they match the staged payments."""
    return records.withColumns(
        {column: F.expr(strip(column)) for column in ("account", "declared_currency")}
    )


def invalid_key_records(records: DataFrame) -> DataFrame:
    """Return records with a null ``account`` or ``valid_from``."""
    return records.filter(f"NOT ({all_not_null(*VERSION_KEY)})")


def profile_versions(cleaned_records: DataFrame) -> DataFrame:
    """Deduplicate records by account and ``valid_from``, keeping the latest by ``recorded_at``."""
    fields = ", ".join(("recorded_at", *PROFILE_FIELDS))
    by_version = cleaned_records.filter(all_not_null(*VERSION_KEY)).groupBy(
        *VERSION_KEY
    )
    return by_version.agg(*aliased_columns(latest=f"max(struct({fields}))")).select(
        *VERSION_KEY, "latest.*"
    )


def with_validity_ranges(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``: the day before the account's next version, or null for the latest version.

    Each window partition holds at most one row per day.
    """
    next_valid_from = "lead(valid_from) OVER (PARTITION BY account ORDER BY valid_from)"
    return versions.selectExpr("*", f"date_sub({next_valid_from}, 1) AS valid_to")


def profiles_as_of(records: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the ``profile`` in effect for each distinct ``(account, day)`` in ``lookup_keys`` that has one.

    This as-of join sorts versions and lookup dates into one timeline per account, with at most two rows per day.
    Unlike a range join, it avoids a cross product of each account's versions and dates.
    """
    versions = profile_versions(clean_records(records)).selectExpr(
        "account",
        "valid_from AS day",
        "false AS is_wanted",
        f"struct({', '.join(PROFILE_FIELDS)}) AS version",
    )
    distinct_keys = (
        lookup_keys.filter(all_not_null("account", "day"))
        .selectExpr("account", "day", "true AS is_wanted")
        .distinct()
    )
    forward_fill_expr = "last(version, true) OVER (PARTITION BY account ORDER BY day, is_wanted ROWS UNBOUNDED PRECEDING)"
    timeline = versions.unionByName(distinct_keys, allowMissingColumns=True).selectExpr(
        "*", f"{forward_fill_expr} AS profile"
    )
    return timeline.filter("is_wanted AND profile IS NOT NULL").select(
        "account", "day", "profile"
    )


def alerts_with_account_profile(alerts: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich each alert with the profiles of its accounts as of the end of the alert week."""
    lookup_keys = alerts.selectExpr(
        "explode(array(alerted_account, related_account)) AS account",
        "period_end AS day",
    )
    profiles = checkpoint(profiles_as_of(records, lookup_keys))
    lookup_tables = [
        (
            profiles.toDF(f"{role}_account", "period_end", role),
            [f"{role}_account", "period_end"],
        )
        for role in ("alerted", "related")
    ]
    return lookup_many(alerts, lookup_tables).selectExpr(
        *ALERT_KEY,
        "total_amount",
        "alerted.record_id",
        "alerted.segment",
        "alerted.risk_rating",
        "related.risk_rating AS related_risk_rating",
    )


def declared_inflow_breaches(
    payments: DataFrame, records: DataFrame, factor: int = 2
) -> DataFrame:
    """Find months when an account's inflow in its declared currency exceeded ``factor`` times the declared amount."""
    group_keys = aliased_columns(
        account="receiver_account",
        day="last_day(transaction_date)",
        payment_currency="payment_currency",
    )
    by_month = positive_amounts(payments).groupBy(*group_keys)
    monthly_inflows = checkpoint(
        by_month.agg(
            *aliased_columns(transaction_count="count(*)", total_amount="sum(amount)")
        )
    )
    enriched_inflows = lookup(
        monthly_inflows,
        profiles_as_of(records, monthly_inflows),
        ["account", "day"],
        "inner",
    )
    inflow_limit = f"CAST({factor:d} * profile.declared_monthly_inflow AS {MONEY_TYPE})"
    return enriched_inflows.filter(
        f"payment_currency = profile.declared_currency AND total_amount > {inflow_limit}"
    ).selectExpr(
        "account AS receiver_account",
        "trunc(day, 'month') AS month_start",
        "payment_currency",
        "transaction_count",
        "total_amount",
        "profile.record_id",
        "profile.declared_monthly_inflow",
    )
