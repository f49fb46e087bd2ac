"""Column names and types shared across tables."""

MONEY_TYPE = "DECIMAL(38,9)"

# Columns of the raw payments landing table, all strings.
RAW_COLUMNS = (
    "date_raw",
    "time_raw",
    "sender_account_raw",
    "receiver_account_raw",
    "amount_raw",
    "payment_currency_raw",
    "received_currency_raw",
    "sender_bank_location_raw",
    "receiver_bank_location_raw",
    "payment_type_raw",
    "is_laundering_raw",
    "laundering_type_raw",
)

# One row per delivery of a payment message. Rows with the same message_id are exact duplicates.
FEED_SCHEMA = "message_id BIGINT, posted_at TIMESTAMP_NTZ, " + ", ".join(
    f"{name} STRING" for name in RAW_COLUMNS
)

# Staged columns that are parsed from strings and can therefore fail to parse.
TYPED_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "transaction_datetime",
    "amount",
    "is_laundering",
)

# Ground truth labels, never exposed to rules.
LABEL_COLUMNS = ("is_laundering", "transaction_pattern")

# The only payment columns that rules require.
PAYMENT_COLUMNS = (
    "transaction_date",
    "transaction_datetime",
    "sender_account",
    "receiver_account",
    "amount",
    "payment_currency",
)

PAIR_KEY = ("sender_account", "receiver_account")

# Grouping key for amounts, which are never summed across calendar weeks or currencies.
WEEK_AND_CURRENCY = ("period_start", "payment_currency")

# Natural key of an alert. alert_id is not a key because it is nullable and not unique.
ALERT_KEY = ("rule_name", "alerted_account", "related_account", *WEEK_AND_CURRENCY)

# Rule name used to report combined results across all rules.
ALL_RULES = "ALL_RULES"
