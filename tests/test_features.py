"""Test user and transaction features on synthetic data against hand-calculated values."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwatch.operators.joins import with_user_columns
from tillwatch.operators.transaction_features import (
    build_point_in_time_features,
    build_sorted_transaction_features,
    build_transaction_features,
)
from tillwatch.operators.user_features import user_features
from tillwatch.plans.users import build_split_features
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.sources.schemas import TRANSACTION_SCHEMA, USER_SCHEMA
from tillwatch.sources.tables import read_merged_export


def january_timestamp(day_and_time):
    return datetime.fromisoformat(f"2024-01-{day_and_time}Z")


@pytest.fixture
def users(spark):
    rows = [
        (1, january_timestamp("01 10:00"), "Ana77@m1.example", "f", "US", "ads", 1),
        (2, january_timestamp("02 00:00"), None, "m", None, "organic", 0),
        (3, january_timestamp("03 00:00"), "no-at-sign", None, "DE", "ads", 0),
        (4, january_timestamp("07 12:00"), "a@b@c", "f", "FR", "organic", 0),
    ]
    return create_small_dataframe(spark, rows, USER_SCHEMA)


@pytest.fixture
def transactions(spark):
    attempts = [
        (1, 1, january_timestamp("01 10:30"), 1.5, "fail", "Invalid CVV"),
        (2, 1, january_timestamp("01 10:30"), 10.0, "fail", "cvv mismatch"),
        (3, 1, january_timestamp("01 10:31:30.6"), 18.5, "Approved", None),
        (4, 1, None, None, "success", None),
        (5, 2, january_timestamp("02 01:00"), None, None, None),
        (6, 4, january_timestamp("07 11:58"), 2.0, "success", None),
    ]
    cards = [
        ("A", "ANA DIAZ", None, "US", "GB", "card"),
        ("B", "Valued Customer", "PREPAID", "DE", "GB", "wallet"),
        ("A", "ana", "debit", "US", "US", "card"),
        (None, None, "virtual", "US", "US", "card"),
        ("A", "Bo Lee", "credit", None, None, None),
        ("C", "no name", "debit", "FR", "FR", "recurring"),
    ]
    return create_small_dataframe(
        spark, map(tuple.__add__, attempts, cards), TRANSACTION_SCHEMA
    )


def assert_last_columns(df, sort_key, expected):
    assert df.columns[-len(expected) :] == list(expected)
    actual = df.orderBy(sort_key).toArrow().to_pydict()
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_user_features(users, transactions):
    expected = {
        "trans_count": [4, 1, 0, 1],
        "total_amount": [30, 0, 0, 2],
        "mean_amount": [10, 0, 0, 2],
        "fail_count": [2, 0, 0, 0],
        "success_count": [1, 0, 0, 1],
        "unique_cards": [2, 1, 0, 1],
        "unique_pay_countries": [2, 0, 0, 1],
        "unique_error_groups": [2, 0, 0, 0],
        "success_rate": [0.25, 0, 0, 1],
        "mins_to_first_trans": [30, 60, 0, -2],
        "activity_duration_mins": [1.51, 0, 0, 0],
        "match_reg_pay": [0, 0, 0, 1],
        "match_reg_card": [1, 0, 0, 1],
        "match_pay_card": [0, 0, 0, 1],
        "total_geo_mismatch": [0, 1, 0, 0],
        "card_type": ["unknown", "credit", "unknown", "debit"],
        "transaction_type": ["card", "unknown", "unknown", "recurring"],
    }
    assert_last_columns(user_features(users, transactions), "id_user", expected)


def test_transaction_features(users, transactions):
    expected = {
        "is_reg_pay_mismatch": [1, 1, 0, 0, 1, 0],
        "is_card_pay_mismatch": [1, 1, 0, 0, 1, 0],
        "is_reg_card_mismatch": [0, 1, 0, 0, 1, 0],
        "geo_mismatch_score": [2, 3, 0, 0, 3, 0],
        "email_domain": [*["m1.example"] * 4, None, "b"],
        "email_digits_count": [3, 3, 3, 3, 0, 0],
        "name_in_email": [1, 0, 1, 0, 0, 0],
        "is_suspicious_cardholder": [0, 1, 0, 1, 0, 1],
        "users_per_card": [2, 1, 2, None, 2, 1],
        "is_prepaid_card": [0, 1, 0, 1, 0, 0],
        "mins_since_reg": [30, 30, 31.51, None, 60, -2],
        "seconds_since_last_trans": [-1, 0, 90.6, -1, -1, -1],
        "trans_hour": [10, 10, 10, None, 1, 11],
        "trans_day_of_week": [0, 0, 0, None, 1, 6],
        "is_micro_payment": [1, 0, 0, 0, 0, 0],
        "is_round_amount": [0, 1, 0, 0, 0, 1],
        "amount_vs_user_avg": [0.149985, 0.9999, 1.849815, None, None, 0.9995],
        "user_trans_sequence": [1, 2, 3, 4, 1, 1],
        "cumulative_fails_before": [0, 1, 2, 2, 0, 0],
        "has_cvv_error_history": [0, 0, 1, 1, 0, 0],
    }
    merged_df = with_user_columns(transactions, users)
    assert_last_columns(build_transaction_features(merged_df), "tx_id", expected)


def test_point_in_time_features_do_not_leak_future_data(transactions):
    expected = {
        "users_per_card_so_far": [1, 1, 1, None, 2, 1],
        "unique_cards_so_far": [1, 2, 2, 2, 1, 1],
        "amount_vs_avg_so_far": [
            1.5 / 1.501,
            10 / 5.751,
            18.5 / 10.001,
            None,
            None,
            2 / 2.001,
        ],
    }
    assert_last_columns(build_point_in_time_features(transactions), "tx_id", expected)


def test_extra_columns_pass_through(users, transactions):
    users = users.withColumns({"plan.name": F.lit("gold"), "status": F.lit("active")})
    assert user_features(users, transactions).columns[:9] == users.columns
    row = (
        build_transaction_features(with_user_columns(transactions, users))
        .filter("tx_id = 1")
        .first()
    )
    assert (row["plan.name"], row["user_status"], row["status"]) == (
        "gold",
        "active",
        "fail",
    )


def test_supports_string_user_ids(users, transactions, tiny_slices):
    string_id_columns = {"id_user": F.concat(F.lit("u"), "id_user")}
    users = users.withColumns(string_id_columns)
    transactions = transactions.withColumns(string_id_columns)
    counts = user_features(users, transactions).select("id_user", "trans_count")
    assert dict(counts.collect()) == {"u1": 4, "u2": 1, "u3": 0, "u4": 1}
    assert (
        build_transaction_features(with_user_columns(transactions, users)).count() == 6
    )


def test_feature_plans_avoid_python_udfs_and_unscalable_operators(
    spark, sample_dir, tiny_slices
):
    transaction_features = build_transaction_features(
        read_merged_export(spark, sample_dir)
    )
    for features in (build_split_features(spark, sample_dir), transaction_features):
        plan = get_physical_plan(features)
        assert not re.findall(
            "Python|Arrow|SinglePartition|collect_|NestedLoop|Cartesian", plan
        )


def test_sorting_features_adds_no_shuffle(spark, sample_dir, tiny_slices):
    merged_df = read_merged_export(spark, sample_dir)
    unsorted_exchanges, sorted_exchanges = (
        get_physical_plan(build(merged_df)).count("Exchange")
        for build in (build_transaction_features, build_sorted_transaction_features)
    )
    assert sorted_exchanges == unsorted_exchanges
