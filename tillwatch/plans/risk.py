"""Jobs that report fraud risk by segment and analyse users linked by shared cards."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import network, risk
from tillwatch.operators.bursts import find_bursts
from tillwatch.operators.frames import union_all
from tillwatch.operators.transaction_features import HISTORY_SOURCES
from tillwatch.plans.users import read_split
from tillwatch.sources.schemas import SPLITS
from tillwatch.sources.tables import (
    read_labels,
    read_merged_export,
    read_transactions,
    read_users,
)

__all__ = [
    "fraud_rate_by_transaction_flag",
    "user_signal_rollup",
    "email_domain_risk",
    "risk_by_weekday_hour",
    "country_route_risk",
    "payment_bursts",
    "shared_cards",
    "approx_users_per_card",
    "card_sharing_rings",
    "hops_to_known_fraud",
]

_CARD_COLUMN = "card_mask_hash"


def fraud_rate_by_transaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud users' share of attempts for each value of seven transaction-level signals."""
    return risk.signal_fraud_rates(read_merged_export(spark, data_dir))


def user_signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the merged export's transaction-level signals to one row per user."""
    return risk.signals_per_user(read_merged_export(spark, data_dir))


def email_domain_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user fraud rate and address digit statistics for each email domain."""
    return risk.risk_by_email_domain(read_users(spark, data_dir, needs=["email"]))


def risk_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, failures, micropayments and fraud users' attempts by weekday and hour."""
    users, transactions = read_split(
        spark, data_dir, needs=["timestamp_tr", "status", "amount"]
    )
    return risk.risk_by_time_of_week(transactions, users)


def country_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud risk for each combination of registration, card and payment country."""
    country_columns = ["reg_country", "card_country", "payment_country"]
    users, transactions = read_split(spark, data_dir, needs=country_columns)
    return risk.risk_by_country_route(transactions, users)


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize attempts into bursts (gaps up to five minutes) with card testing indicators."""
    return find_bursts(
        read_transactions(spark, data_dir, needs=[_CARD_COLUMN, *HISTORY_SOURCES])
    )


def shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards shared by multiple users and count the known fraudsters on each."""
    transactions = _read_all_transactions(spark, data_dir, "timestamp_tr", "status")
    return risk.cards_with_several_users(transactions, read_labels(spark, data_dir))


def approx_users_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per card, for skewed data where some cards have millions of users."""
    return risk.estimated_users_per_card(_read_all_transactions(spark, data_dir))


def card_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into card-sharing rings (connected components) with their known fraudsters."""
    return network.find_card_rings(
        _read_all_transactions(spark, data_dir), read_labels(spark, data_dir)
    )


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-card hops from each test user to the nearest known fraudster."""
    distances = network.compute_hops_to_fraud(
        _read_all_transactions(spark, data_dir), read_labels(spark, data_dir)
    )
    users = read_users(spark, data_dir, "test", needs=["id_user"])
    return users.select("id_user").join(distances, "id_user", "left")


def _read_all_transactions(
    spark: SparkSession, data_dir: str, *needs: str
) -> DataFrame:
    return union_all(
        read_transactions(spark, data_dir, split, [_CARD_COLUMN, *needs])
        for split in SPLITS
    )
