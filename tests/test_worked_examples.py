"""Tests reports against hand-computed values for six synthetic users and seven transactions."""

from datetime import UTC, datetime, timedelta

import pytest

from tests import awkward_data
from tests.support import index_by_key
from tillwatch.cli import JOBS
from tillwatch.sources import schemas

# A Monday.
START = datetime(2025, 3, 3, 10, tzinfo=UTC)

USERS = [
    (1, START, "a1@Shop.com", "f", "DE", "ads", 0),
    (2, START, "b234@shop.com ", "m", "FR", "ads", 1),
    (3, START, "c@mail.org", None, "DE", "seo", 0),
    *[(id_user, START, None, "f", "DE", "seo", 0) for id_user in (4, 5, 6)],
]

# Fields: user ID, minutes after START, amount, status, error group, card hash.
TRANSACTIONS = [
    (1, 0, 10.0, "success", None, "A"),
    (1, 90, 20.0, "fail", "limit", "A"),
    (2, 1, 1.0, "fail", "bad CVV", "A"),
    (2, 6, 1.5, "fail", None, "B"),
    (2, 7, 50.0, "success", None, "C"),
    (2, 13, 0.5, "success", None, "C"),
    (None, 30, 5.0, "success", None, "B"),
]

# Each fold's model is a decision stump: margin +2 for users with multiple cards, otherwise -2.
NODES = [
    {
        "node": 0,
        "feature": "unique_cards",
        "threshold": 1.5,
        "left_child": 1,
        "right_child": 2,
        "cover": 4,
    },
    {"node": 1, "cover": 3, "leaf_value": -2.0},
    {"node": 2, "cover": 1, "leaf_value": 2.0},
]


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


EXPECTED = {
    "payment_bursts": (
        "true",
        [(2, 2, minutes_after_start(1), minutes_after_start(7), 3, 3, 2, 1, 2)],
    ),
    "shared_cards": (
        "true",
        [("A", 2, 1, 6, 4, minutes_after_start(0), minutes_after_start(90))],
    ),
    "user_signal_rollup": (
        "true",
        [
            (1, 2, 2, 0, 0.0, 0.0, 1.0, 0.0, 5400.0, 5400.0),
            (2, 4, 2, 2, 0.75, 0.0, 1.0, 0.0, 60.0, 300.0),
        ],
    ),
    "email_domain_risk": (
        "true",
        [("shop.com", 2, 1, 50.0, 2.0), ("mail.org", 1, 0, 0.0, 0.0)],
    ),
    "risk_by_weekday_hour": (
        "true",
        [(0, 10, 6, 2, 2, 3, 5, 80.0), (0, 11, 1, 1, 1, 0, 1, 0.0)],
    ),
    "country_route_risk": (
        "true",
        [("DE", "DE", "DE", 0, 2, 1, 0, 0.0), ("FR", "DE", "DE", 2, 4, 1, 1, 100.0)],
    ),
    "fraud_rate_by_transaction_flag": (
        "feature = 'is_round_amount'",
        [("is_round_amount", 0, 2, 1, 2, 100.0), ("is_round_amount", 1, 4, 2, 2, 50.0)],
    ),
    "fraud_rate_by_category": (
        "feature = 'card_type'",
        [("card_type", "debit", 2, 1, 50.0, 1), ("card_type", "unknown", 4, 0, 0.0, 2)],
    ),
    "feature_outliers": ("feature = 'fail_count'", [(1, "fail_count", 0, 1.0, "high")]),
    "metrics_by_segment": (
        "feature = 'traffic_type'",
        [
            ("traffic_type", "ads", 2, 1, 0, 0, 1.0, 1.0, 1.0),
            ("traffic_type", "seo", 4, 0, 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "explore_training_features": (
        "section = 'shape' OR (section = 'median' AND item = 'fail_count')",
        [
            ("shape", "rows", "", 6.0),
            ("shape", "columns", "", 24.0),
            ("median", "fail_count", "0", 0.0),
            ("median", "fail_count", "1", 2.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    users = [dict(zip(schemas.USER_SCHEMA.names, user)) for user in USERS]
    transactions = [
        dict(
            zip(
                schemas.TRANSACTION_SCHEMA.names,
                (
                    n,
                    user,
                    minutes_after_start(minutes),
                    *rest,
                    None,
                    "debit",
                    "DE",
                    "DE",
                    "card",
                ),
            )
        )
        for n, (user, minutes, *rest) in enumerate(TRANSACTIONS)
    ]
    users_by_id = {user["id_user"]: user for user in users}
    merged = [
        users_by_id.get(row["id_user"], {})
        | row
        | {
            "timestamp_tr": row["timestamp_tr"].isoformat(),
            "timestamp_reg": START.isoformat(),
        }
        for row in transactions
    ]
    trees = [
        {"tree_id": n, "fold": n, "boost_round": 1, "nodes": NODES} for n in range(1, 6)
    ]
    tables = {
        "train_users": awkward_data.table(users, schemas.USER_SCHEMA),
        "test_users": awkward_data.table(users, schemas.USER_SCHEMA[:-1]),
        "train_transactions": awkward_data.table(
            transactions, schemas.TRANSACTION_SCHEMA
        ),
        "test_transactions": awkward_data.table(
            transactions, schemas.TRANSACTION_SCHEMA
        ),
        "merged_export": awkward_data.table(merged, schemas.MERGED_SCHEMA),
        "model_trees": awkward_data.table(trees, schemas.TREE_SCHEMA),
    }
    awkward_data.write_tables(input_dir := tmp_path_factory.mktemp("worked"), tables)
    return str(input_dir)


def collect_row_set(df):
    return {tuple(row.values()) for row in df.toArrow().to_pylist()}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_values(spark, data_dir, name):
    condition, expected = EXPECTED[name]
    assert collect_row_set(JOBS[name](spark, data_dir).filter(condition)) == set(
        expected
    )


def test_category_encoding_is_ordered_and_preserves_nulls(spark, data_dir):
    encoded_df = JOBS["encode_model_inputs"](spark, data_dir).filter("id_user <= 3")
    codes_df = encoded_df.select("id_user", "gender_code", "card_type_code")
    assert collect_row_set(codes_df) == {(1, 0, 0), (2, 1, 0), (3, None, 1)}


def test_exploration_writes_preview_and_correlations(spark, data_dir, tmp_path):
    JOBS["explore_training_features"](spark, data_dir, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "preview"))
    for preview_df in (output_df, JOBS["preview_training_features"](spark, data_dir)):
        expected_totals = {(1, 30.0), (2, 53.0), (3, 0.0), (4, 0.0), (5, 0.0)}
        assert (
            collect_row_set(preview_df.select("id_user", "total_amount"))
            == expected_totals
        )
    matrix = index_by_key(
        spark.read.parquet(str(tmp_path / "correlations")), "col_a", "col_b"
    )
    assert matrix["fail_count", "is_fraud"]["corr"] == pytest.approx(
        1.5 / (3.5 * 5 / 6) ** 0.5
    )
    assert matrix["fail_count", "trans_count"]["corr"] == pytest.approx(1)
