"""The 17 user-level payment behaviour features.

They aggregate each user's full history, so they are not point-in-time correct.
Every aggregate uses map-side partial aggregation with fixed-size state per user, so a hot user
with a third of all transactions costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tillwatch.functions.basics import safe_rate
from tillwatch.functions.geography import geo_match_flags
from tillwatch.functions.payments import is_fail, is_success
from tillwatch.functions.times import minutes_between, time_key_nulls_last
from tillwatch.operators.frames import fill_missing, project
from tillwatch.sources.schemas import struct_of

SUMMARY_SCHEMA = struct_of(
    trans_count=LongType(),
    total_amount=DoubleType(),
    mean_amount=DoubleType(),
    fail_count=LongType(),
    success_count=LongType(),
    unique_cards=LongType(),
    unique_pay_countries=LongType(),
    unique_error_groups=LongType(),
    success_rate=DoubleType(),
)
FIRST_ACTIVITY_SCHEMA = struct_of(
    mins_to_first_trans=DoubleType(),
    activity_duration_mins=DoubleType(),
    match_reg_pay=IntegerType(),
    match_reg_card=IntegerType(),
    match_pay_card=IntegerType(),
    total_geo_mismatch=IntegerType(),
    card_type=StringType(),
    transaction_type=StringType(),
)

USER_FEATURES = (*SUMMARY_SCHEMA.names, *FIRST_ACTIVITY_SCHEMA.names)
TEXT_USER_FEATURES = ("card_type", "transaction_type")
NUMERIC_USER_FEATURES = tuple(
    name for name in USER_FEATURES if name not in TEXT_USER_FEATURES
)

# Placeholder for a missing category in the user feature table.
UNKNOWN_CATEGORY = "unknown"

# Maps each distinct-count feature to its source column.
DISTINCT_COUNT_COLUMNS = {
    "unique_cards": "card_mask_hash",
    "unique_pay_countries": "payment_country",
    "unique_error_groups": "error_group",
}

# User and transaction columns required by the features, excluding the ID columns.
SUMMARY_SOURCES = ("amount", "status", *DISTINCT_COUNT_COLUMNS.values())
FIRST_ACTIVITY_SOURCES = (
    "timestamp_reg",
    "reg_country",
    "timestamp_tr",
    "card_country",
    "payment_country",
    *TEXT_USER_FEATURES,
)
FEATURE_SOURCES = (*SUMMARY_SOURCES, *FIRST_ACTIVITY_SOURCES)


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate counts, amounts, outcomes and distinct counts for each user with transactions."""
    return (
        _with_distinct_counts(
            _aggregate_per_user(transactions, spending_aggregates()), transactions
        )
        .withColumn("success_rate", _success_rate())
        .select("id_user", *SUMMARY_SCHEMA.names)
    )


def build_first_activity_features(
    users: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build activity timing and first-transaction features for each user with transactions."""
    return (
        _aggregate_per_user(transactions, activity_aggregates())
        .join(
            users.select("id_user", "timestamp_reg", "reg_country"), "id_user", "left"
        )
        .withColumns(_first_activity_columns())
        .select("id_user", *FIRST_ACTIVITY_SCHEMA.names)
    )


def user_features(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add all 17 features to ``users``. Transactions with no matching user are dropped."""
    user_aggregates = _aggregate_per_user(
        transactions, [*spending_aggregates(), *activity_aggregates()]
    )
    return build_features_from_aggregates(
        users, _with_distinct_counts(user_aggregates, transactions)
    )


def build_features_from_aggregates(
    users: DataFrame, user_aggregates: DataFrame, how: str = "left"
) -> DataFrame:
    """Derive the features from per-user aggregates, filling nulls with 0 or ``unknown``."""
    users = users.drop(*USER_FEATURES)
    derived_columns = {"success_rate": _success_rate(), **_first_activity_columns()}
    features = users.join(user_aggregates, "id_user", how).withColumns(derived_columns)
    features = project(features, [*users.columns, *USER_FEATURES])
    features = fill_missing(features, NUMERIC_USER_FEATURES, 0)
    return fill_missing(features, TEXT_USER_FEATURES, UNKNOWN_CATEGORY)


def spending_aggregates() -> list[Column]:
    """Return count, amount and outcome aggregates over all transactions, including failed ones."""
    status = F.col("status")
    return [
        F.count("tx_id").alias("trans_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.avg("amount").alias("mean_amount"),
        F.sum(is_fail(status)).alias("fail_count"),
        F.sum(is_success(status)).alias("success_count"),
    ]


def activity_aggregates() -> list[Column]:
    """Return aggregates for the min and max timestamps and the first transaction, keeping nulls."""
    transaction = F.struct("card_country", "payment_country", *TEXT_USER_FEATURES)
    sort_key = F.struct(time_key_nulls_last(F.col("timestamp_tr")), "tx_id")
    return [
        F.min("timestamp_tr").alias("_first_time"),
        F.max("timestamp_tr").alias("_last_time"),
        F.min_by(transaction, F.when(F.col("tx_id").isNotNull(), sort_key)).alias(
            "_first_attempt"
        ),
    ]


def unpivot_distinct_count_columns(transactions: DataFrame) -> DataFrame:
    """Unpivot the distinct-count source columns into non-null ``(id_user, kind, value)`` rows."""
    exploded = F.posexplode(F.array(*DISTINCT_COUNT_COLUMNS.values())).alias(
        "kind", "value"
    )
    return transactions.select("id_user", exploded).filter(
        F.col("id_user").isNotNull() & F.col("value").isNotNull()
    )


def distinct_count_aggregates() -> list[Column]:
    """Return count aggregates over deduplicated :func:`unpivot_distinct_count_columns` output."""
    return [
        F.count_if(F.col("kind") == index).alias(name)
        for index, name in enumerate(DISTINCT_COUNT_COLUMNS)
    ]


def _aggregate_per_user(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.filter(F.col("id_user").isNotNull()).groupBy("id_user").agg(*aggregates)


def _with_distinct_counts(
    user_aggregates: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the distinct counts separately and join them to the other aggregates.

    Deduplicating by value distributes a hot user's cards across tasks, whereas a per-user set would
    collect them in one. Both sides end up partitioned by user, so the join adds no shuffle.
    """
    distinct_counts = _aggregate_per_user(
        unpivot_distinct_count_columns(transactions).distinct(),
        distinct_count_aggregates(),
    )
    return user_aggregates.join(
        distinct_counts.hint("merge"), "id_user", "left"
    ).fillna(0, list(DISTINCT_COUNT_COLUMNS))


def _success_rate() -> Column:
    return safe_rate(F.col("success_count"), F.col("trans_count"))


def _first_activity_columns() -> dict[str, Column]:
    first_transaction = F.col("_first_attempt")
    first_timestamp = F.col("_first_time")
    geo_flags = geo_match_flags(
        F.col("reg_country"),
        first_transaction["payment_country"],
        first_transaction["card_country"],
    )
    return {
        "mins_to_first_trans": minutes_between(F.col("timestamp_reg"), first_timestamp),
        "activity_duration_mins": minutes_between(first_timestamp, F.col("_last_time")),
        **geo_flags,
        # Users without transactions have no countries to compare, so leave the count null.
        "total_geo_mismatch": F.when(
            first_transaction.isNotNull(), geo_flags["total_geo_mismatch"]
        ),
        **{name: first_transaction[name] for name in TEXT_USER_FEATURES},
    }
