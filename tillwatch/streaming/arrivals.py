"""Streaming jobs for row-level processing of CSV lines and transaction change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import with_user_columns
from tillwatch.operators.slicing import Slicing
from tillwatch.operators.transaction_features import row_level_features
from tillwatch.sources import csv_lines, schemas
from tillwatch.sources.csv_lines import TRANSACTION_FORMAT
from tillwatch.sources.tables import read_users
from tillwatch.streaming import runner
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tillwatch.workspace import resolve_job_folder, run_concurrently

__all__ = ["stream_csv_intake", "stream_transaction_flags"]


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV lines into a typed table, quarantine invalid ones, and return per-file stats."""
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/csv_intake"

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        accepted = csv_lines.get_accepted_rows(parsed, TRANSACTION_FORMAT)
        rejected = csv_lines.get_rejected_lines(parsed, TRANSACTION_FORMAT)
        run_concurrently(
            spark,
            lambda: runner.append_batch(accepted, f"{folder}/transactions", batch_id),
            lambda: runner.append_batch(rejected, f"{folder}/quarantine", batch_id),
            lambda: runner.append_batch(
                _compute_file_stats(parsed), f"{folder}/accounts", batch_id
            ),
        )

    lines = runner.stream_table(spark, data_dir, schemas.TRANSACTION_LINES, pace)
    parsed_lines = csv_lines.parse_lines(lines, TRANSACTION_FORMAT)
    runner.run_stream(parsed_lines, write_batch, f"{folder}/checkpoint", pace)
    sum_columns = ["n_lines", "n_skipped", "n_loaded", "n_rejected", "total_amount"]
    return (
        runner.read_appended(spark, f"{folder}/accounts")
        .groupBy("file_name")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def stream_transaction_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate redelivered change events and add row-level features to each."""
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/transaction_flags"
    users = read_users(spark, data_dir).select(
        "id_user", "timestamp_reg", "email", "reg_country"
    )
    features = row_level_features()

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        slicing = Slicing.measure(changes, ["id_user"], [F.col("change_id")])
        flagged = with_user_columns(changes, users, slicing).withColumns(features)
        rows = flagged.select("change_id", "tx_id", "id_user", *features)
        runner.append_batch(rows, f"{folder}/table", batch_id)

    feed = runner.stream_table(spark, data_dir, schemas.TRANSACTION_FEED, pace)
    runner.run_stream(
        feed.dropDuplicates(["change_id"]), write_batch, f"{folder}/checkpoint", pace
    )
    return runner.read_appended(spark, f"{folder}/table")


def _compute_file_stats(parsed: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    is_accepted = outcome == csv_lines.ACCEPTED
    event_time = F.when(is_accepted, F.col("timestamp_tr"))
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(outcome == csv_lines.SKIPPED).alias("n_skipped"),
        F.count_if(is_accepted).alias("n_loaded"),
        F.count_if(outcome == csv_lines.REJECTED).alias("n_rejected"),
        F.zeroifnull(F.sum(F.when(is_accepted, F.col("amount")))).alias("total_amount"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )
