"""Tests for payment landing, type casting and profiling."""

import datetime
from decimal import Decimal

import pytest

from paysieve.operators import profiling, staging
from paysieve.schema import RAW_COLUMNS
from tests.building import frame, payment, make_staged_payments, values


def test_conform_to_raw_schema_matches_by_name_and_casts_to_string(spark):
    source_df = frame(spark, [payment("007", amount="12.5")]).select(
        *reversed(RAW_COLUMNS)
    )
    renamed_df = source_df.selectExpr(
        "* EXCEPT (amount_raw)", "double(amount_raw) AS Amount", "1 AS Branch"
    )
    assert staging.conform_to_raw_schema(renamed_df).first().asDict() == payment(
        "007", amount="12.5"
    )


def test_rejects_missing_duplicate_or_non_string_raw_columns(spark):
    raw_df = frame(spark, [payment()])
    with pytest.raises(ValueError, match="amount_raw"):
        staging.conform_to_raw_schema(raw_df.selectExpr("*", "amount_raw AS Amount"))
    with pytest.raises(ValueError, match="date_raw"):
        staging.stage_transactions(raw_df.drop("date_raw"))
    with pytest.raises(ValueError, match="amount_raw"):
        staging.stage_transactions(
            raw_df.selectExpr("* EXCEPT (amount_raw)", "1 AS amount_raw")
        )


def test_staging_keeps_every_row_and_counts_parse_failures(spark):
    # Deliberately invalid values.
    rows = [
        payment(" 007\t"),
        payment(on="soon"),
        payment(at="25:61:00", amount="n/a"),
        dict.fromkeys(RAW_COLUMNS),
    ]
    payments_df = make_staged_payments(spark, rows)
    assert values(payments_df, "sender_account") == ["007", "A", "A", None]
    assert tuple(staging.staging_null_audit(payments_df).first()) == (4, 2, 2, 3, 2, 1)


def test_invalid_payments_keep_raw_values_and_list_all_reasons(spark):
    # Deliberately invalid values; surrounding whitespace alone does not fail validation.
    rows = [
        payment(" A "),
        payment(" ", amount=" -1 ", label="2"),
        dict.fromkeys(RAW_COLUMNS),
    ]
    assert values(
        staging.find_invalid_payments(frame(spark, rows)), "amount_raw", "reasons"
    ) == [
        (" -1 ", ["sender", "not_positive", "label"]),
        (None, ["date", "time", "sender", "receiver", "currency", "amount", "label"]),
    ]


def test_rule_input_assigns_weeks_across_year_boundary_and_drops_labels(spark):
    rule_input_df = staging.rule_input(
        make_staged_payments(
            spark, [payment(on="2023-01-01"), payment(on=None), payment(amount=0)]
        )
    )
    assert not {"is_laundering", "transaction_pattern"} & set(rule_input_df.columns)
    expected_weeks = [
        (datetime.date(2022, 12, 26), datetime.date(2023, 1, 1)),
        (None, None),
    ]
    assert values(rule_input_df, "period_start", "period_end") == expected_weeks


def test_distinct_counts_include_null_for_accounts_and_pairs_but_not_senders(spark):
    payments_df = make_staged_payments(
        spark,
        [
            payment("A", "B"),
            payment("B", "A"),
            payment(None, "A"),
            payment(None, None),
            payment("", "A"),
        ],
    )
    assert tuple(profiling.count_distinct_accounts(payments_df).first()) == (3, 2, 4, 5)


def test_duplicates_and_distinct_values_compare_typed_values(spark):
    payments_df = make_staged_payments(
        spark,
        [
            payment(amount=text)
            for text in ("5", "5.00", " 5e0", "bad", "worse", "0.00000001")
        ],
    )
    assert set(values(profiling.exact_duplicates(payments_df), "amount", "copies")) == {
        (5, 3),
        (None, 2),
    }
    amount_profile = (
        profiling.profile_columns(payments_df).filter("column_name = 'amount'").first()
    )
    assert tuple(amount_profile) == (6, "amount", "decimal(38,9)", 4, 2, 3)


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([], (0, None, None, None, None, None, None, None)),
        ([7, None], (1, 7, None, 7, 7, 7, 7, 7)),
        (
            ["0.1"] * 3,
            (3, pytest.approx(0.1), 0, Decimal("0.1"), 0.1, 0.1, 0.1, Decimal("0.1")),
        ),
        ([-4, 0, 0, 12], (4, 2, pytest.approx(48**0.5), -4, -1, 0, 3, 12)),
    ],
)
def test_describe_amounts_interpolates_quartiles(spark, amounts, expected):
    payments_df = make_staged_payments(
        spark, [payment(amount=amount) for amount in amounts]
    )
    assert tuple(profiling.describe_amounts(payments_df).first()) == expected


def test_profiling_empty_table_returns_zero_counts(spark):
    empty_df = make_staged_payments(spark, [])
    assert tuple(profiling.profile_dataset(empty_df).first()) == (
        0,
        0,
        None,
        None,
        None,
        None,
        *[0] * 10,
    )
    assert values(profiling.profile_columns(empty_df), "distinct_values") == [0] * 13
