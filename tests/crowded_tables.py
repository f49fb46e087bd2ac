"""Synthetic tables dense with edge cases: ties, nulls, duplicates and values exactly at a threshold."""

import datetime
import random
from decimal import Decimal
from pathlib import Path

from paysieve.schema import FEED_SCHEMA, RAW_COLUMNS
from tests.building import MONDAY, day, payment, write_parquet

ACCOUNTS = [
    "hub",
    "a",
    "A",
    "b",
    " b",
    "",
    "é",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{BANK}",
    *map(str, range(16)),
]
CURRENCIES = ["Old crown"] * 12 + ["Old_crown", "Écu", ""]
AMOUNTS = ["900", "1000", "1800", "2000", "2000.000000001", "3600", "4000"] * 5
AMOUNTS += ["5000", "10000", "10000.01", "0", "-5", "?"]
TIMES = ["00:00:00", "02:30:00", "10:59:00", "11:29:00", "11:29:00.000001", "23:59:59"]

# The second date range follows a long gap and includes the start of daylight saving time in Europe.
DAYS = [*range(-23, -4), *range(85, 93)]

PROFILE_SCHEMA = (
    "record_id BIGINT, account STRING, valid_from DATE, recorded_at TIMESTAMP_NTZ, segment STRING, risk_rating STRING, "
    "declared_currency STRING, declared_monthly_inflow DECIMAL(18,2)"
)
RATE_SCHEMA = "rate_id BIGINT, currency STRING, rate_date DATE, rate DECIMAL(12,6), published_at TIMESTAMP_NTZ"
SETTING_SCHEMA = (
    "setting_id BIGINT, rule_name STRING, min_count INT, max_count INT, min_spread INT, min_total DECIMAL(18,2), "
    "max_total DECIMAL(18,2), max_average DECIMAL(18,2), max_single DECIMAL(18,2), min_span_hours INT"
)


def _timestamp_at_hour(hours: float) -> datetime.datetime:
    return datetime.datetime.combine(MONDAY, datetime.time()) + datetime.timedelta(
        hours=hours
    )


def _random_payment(rng: random.Random, days) -> dict:
    sender, receiver = rng.choices(
        ACCOUNTS, [1 / (rank + 1) for rank in range(len(ACCOUNTS))], k=2
    )
    return payment(
        sender,
        receiver,
        rng.choice(AMOUNTS),
        rng.choice(days),
        rng.choice(TIMES),
        rng.choice(CURRENCIES),
        rng.choice("000012"),
        sender_bank_location_raw=rng.choice(["Here", "There", ""]),
    )


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: None if name in RAW_COLUMNS and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def deliveries(seed: int) -> list[dict]:
    """Generate feed messages ordered by ``posted_at``, including duplicate deliveries."""
    rng = random.Random(seed)
    payments = [_random_payment(rng, range(77, 101)) for _ in range(900)]
    payments += [
        payment("1", "2", on=rng.randrange(77, 101), at=rng.choice(TIMES))
        for _ in range(300)
    ]
    messages = []
    for message_id, row in enumerate(payments):
        event_time = datetime.datetime.fromisoformat(
            f"{row['date_raw']} {row['time_raw']}"
        )
        delay = datetime.timedelta(
            hours=rng.choice([0] * 12 + [-73, -72, 24, 72, 73, 96, 240])
        )
        messages.append(
            _inject_nulls(
                rng, {"message_id": message_id, "posted_at": event_time + delay, **row}
            )
        )
    return sorted(
        messages + rng.choices(messages, k=80), key=lambda row: row["posted_at"]
    )


def generate_customer_records(seed: int) -> list[tuple]:
    """Generate customer records with many versions and corrections for a small set of accounts."""
    rng = random.Random(seed)
    return [
        (
            record_id,
            rng.choice([*ACCOUNTS[:14], None]),
            rng.choice([None, *map(day, (-400, -15, -14, -1, 0, 90, 91))]),
            _timestamp_at_hour(rng.choice([-9000, -1, 0])),
            rng.choice(["retail", "Retail", None]),
            rng.choice(["low", "high", None]),
            rng.choice(["Old crown", " Old crown\t", "Écu", None]),
            rng.choice([Decimal(0), Decimal(1000), Decimal(50000), None]),
        )
        for record_id in range(150)
    ]


def write_tables(output_dir: Path, seed: int) -> None:
    """Write the payments, payment feed, customer records, FX rates and candidate rule settings as Parquet."""
    rng = random.Random(seed)
    payments = [_inject_nulls(rng, _random_payment(rng, DAYS)) for _ in range(1200)]
    write_parquet(
        output_dir / "raw_transactions.parquet", payments + rng.choices(payments, k=100)
    )
    write_parquet(output_dir / "payment_feed.parquet", deliveries(seed), FEED_SCHEMA)
    write_parquet(
        output_dir / "account_profiles.parquet",
        generate_customer_records(seed),
        PROFILE_SCHEMA,
    )
    rates = [None, *map(Decimal, ("0", "1", "1", "0.999995", "1.25"))]
    quotes = [
        (
            rate_id,
            rng.choice(["Old crown", "Écu"]),
            day(rng.choice([-24, -15, -14, 84])),
            rng.choice(rates),
            _timestamp_at_hour(rate_id % 2),
        )
        for rate_id in range(40)
    ]
    write_parquet(output_dir / "fx_rates.parquet", quotes, RATE_SCHEMA)
    bounds = (2, 8, 3, Decimal(4000), Decimal(25000), Decimal(2000), Decimal(4000), 48)
    settings = [
        (
            setting_id,
            rng.choice(["STRUCTURING", "SMURFING", "other"]),
            *(rng.choice([bound, None]) for bound in bounds),
        )
        for setting_id in range(20)
    ]
    write_parquet(output_dir / "rule_settings.parquet", settings, SETTING_SCHEMA)
