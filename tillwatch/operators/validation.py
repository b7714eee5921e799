"""Data quality checks for rows that the feature jobs would silently drop, fill or double-count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import column
from tillwatch.operators.frames import union_all
from tillwatch.operators.joins import with_user_columns


def run_quality_checks(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Run eight checks on a split, returning a ``(check_name, n_found, n_checked)`` row for each."""
    return union_all(
        [
            _check_transactions(users, transactions),
            _check_duplicates(transactions),
            _check_users(users, transactions),
        ]
    )


def _check_transactions(users: DataFrame, transactions: DataFrame) -> DataFrame:
    user = F.col("id_user")
    timestamp = F.col("timestamp_tr")
    registered_users = users.select(
        user, "timestamp_reg", F.lit(True).alias("registered")
    )
    joined = with_user_columns(
        transactions.select("tx_id", user, timestamp, "amount"), registered_users
    )
    return _count_violations(
        joined,
        {
            "null_user": user.isNull(),
            "null_time": timestamp.isNull(),
            "null_amount": F.col("amount").isNull(),
            "unknown_user": user.isNotNull() & F.col("registered").isNull(),
            "before_registration": timestamp < F.col("timestamp_reg"),
        },
    )


def _check_duplicates(transactions: DataFrame) -> DataFrame:
    dedup_columns = [column(name) for name in transactions.columns if name != "tx_id"]
    row_counts = transactions.groupBy(dedup_columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        F.lit("repeated_row").alias("check_name"),
        F.zeroifnull(F.sum(F.col("_copies") - 1)).alias("n_found"),
        F.zeroifnull(F.sum("_copies")).alias("n_checked"),
    )


def _check_users(users: DataFrame, transactions: DataFrame) -> DataFrame:
    transacting_users = (
        transactions.select("id_user").distinct().withColumn("has_paid", F.lit(True))
    )
    return _count_violations(
        users.select("id_user", "timestamp_reg").join(
            transacting_users, "id_user", "left"
        ),
        {
            "null_registration": F.col("timestamp_reg").isNull(),
            "no_transactions": F.col("has_paid").isNull(),
        },
    )


def _count_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    violation_counts = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return (
        df.agg(F.count("*").alias("n_checked"), *violation_counts)
        .unpivot("n_checked", None, "check_name", "n_found")
        .select("check_name", "n_found", "n_checked")
    )
