"""Jobs that build user-level features from payment behaviour."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.identity import email_digits_count, email_domain
from tillwatch.operators.frames import union_labelled
from tillwatch.operators.risk import ROLLED_UP_SIGNALS, roll_up_signals
from tillwatch.operators.user_features import (
    FEATURE_SOURCES,
    FIRST_ACTIVITY_SOURCES,
    SUMMARY_SOURCES,
    build_first_activity_features,
    summarize_transactions,
    user_features,
)
from tillwatch.plans.intake import ingest_lines
from tillwatch.plans.transactions import features_of_both_splits
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.csv_lines import TRANSACTION_FORMAT, USER_FORMAT
from tillwatch.sources.schemas import SPLITS
from tillwatch.sources.tables import read_transactions, read_users
from tillwatch.workspace import resolve_job_folder, materialize, run_concurrently

__all__ = [
    "build_user_features",
    "csv_to_user_features",
    "user_transaction_summary",
    "user_first_activity",
]

# Optional user features derived from the email address and transaction-level signals.
EXTRA_FEATURES = (
    "email_domain",
    "email_digits_count",
    "max_users_per_card",
    "max_geo_mismatch_score",
    "micro_share",
    "prepaid_share",
    "suspicious_holder_share",
    "name_in_email_share",
    "min_gap_seconds",
    "median_gap_seconds",
)


def build_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test feature tables: 17 features per user, even without transactions."""
    folder = resolve_job_folder(spark, "user_features", output_dir)
    return union_labelled("split", write_user_features(spark, data_dir, folder))


def csv_to_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw CSV lines, deduplicating users to their latest record."""
    folder = resolve_job_folder(spark, "user_features", output_dir)
    ingested_users, transactions = run_concurrently(
        spark,
        lambda: ingest_lines(spark, data_dir, USER_FORMAT, folder),
        lambda: ingest_lines(spark, data_dir, TRANSACTION_FORMAT, folder),
    )
    dedup_window = Window.partitionBy("id_user").orderBy(F.desc("line_id"))
    users = (
        ingested_users.filter(F.col("id_user").isNotNull())
        .withColumn("age", F.row_number().over(dedup_window))
        .filter(F.col("age") == 1)
        .drop("line_id", "age")
    )
    return write_csv(user_features(users, transactions), f"{folder}/user_features")


def user_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, spend, outcomes and distinct cards, countries and errors per payer."""
    return summarize_transactions(
        read_transactions(spark, data_dir, needs=SUMMARY_SOURCES)
    )


def user_first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's time to first attempt, activity span and first-attempt geography."""
    return build_first_activity_features(
        *read_split(spark, data_dir, needs=FIRST_ACTIVITY_SOURCES)
    )


def read_split(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    needs: Sequence[str] = FEATURE_SOURCES,
) -> tuple[DataFrame, DataFrame]:
    """Read a split's users and transactions, requiring the feature source columns by default."""
    users = read_users(spark, data_dir, split, needs)
    return users, read_transactions(spark, data_dir, split, needs)


def build_split_features(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Build one split's user features from the input tables without persisting them."""
    return user_features(*read_split(spark, data_dir, split))


def build_extended_features(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build each split's user features plus :data:`EXTRA_FEATURES`, which are null if undefined."""
    join_keys = ["split", "id_user"]
    email = F.col("email")
    signals = materialize(
        features_of_both_splits(spark, data_dir).select(*join_keys, *ROLLED_UP_SIGNALS)
    )
    users = union_labelled(
        "split",
        {split: build_split_features(spark, data_dir, split) for split in SPLITS},
    )
    extended_df = materialize(
        users.drop(*EXTRA_FEATURES)
        .withColumn("email_domain", email_domain(email))
        .withColumn("email_digits_count", email_digits_count(email))
        .join(
            roll_up_signals(signals, signals, join_keys).drop("trans_count"),
            join_keys,
            "left",
        )
    )
    return {
        split: extended_df.filter(F.col("split") == split).drop("split")
        for split in SPLITS
    }


def write_user_features(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Write ``train_features`` and ``test_features`` as CSV, and return them by split."""

    def write_split(split: str) -> tuple[str, DataFrame]:
        features = build_split_features(spark, data_dir, split)
        return split, write_csv(features, f"{folder}/{split}_features")

    return dict(
        run_concurrently(spark, *[partial(write_split, split) for split in SPLITS])
    )
