"""Streaming jobs that monitor card sharing and hourly failures for signs of abuse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import start_of_hour
from tillwatch.operators.risk import trouble_counts, trouble_flags
from tillwatch.sources import schemas
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming import runner
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tillwatch.workspace import Scratch, resolve_job_folder

__all__ = ["stream_users_per_card", "stream_hourly_failures"]

_CARD_COLUMN = "card_mask_hash"


def stream_users_per_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each card's distinct user count and when it was first shared.

    State is keyed by card and user, so a card with millions of users does not cause skew. It is
    stored only in the ``uses`` table. A streaming aggregation would duplicate it and disable
    adaptive query execution, without which every task writes a file to every table bucket.
    """
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/live_cards"
    usage_table = KeyedTable(spark, f"{folder}/uses", [_CARD_COLUMN, "id_user"])
    card_table = KeyedTable(spark, f"{folder}/table", [_CARD_COLUMN])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            merged = changed = updates
            if usage_table.exists(before=batch_id):
                merged = scratch.store(
                    _merge_card_usage(
                        usage_table.rows_with(updates, before=batch_id), updates
                    )
                )
                changed = merged.filter("moved").drop("moved")
            usage_table.upsert(changed, batch_id)
            card_table.upsert(_summarize_cards(merged), batch_id)

    spec = schemas.TRANSACTIONS["train"].needing(
        [_CARD_COLUMN, "id_user", "timestamp_tr"]
    )
    attempts = (
        runner.stream_table(spark, data_dir, spec, pace)
        .filter(F.col(_CARD_COLUMN).isNotNull())
        .select(_CARD_COLUMN, "id_user", "timestamp_tr")
    )
    runner.run_stream(
        attempts, write_batch, f"{folder}/checkpoint", pace, _aggregate_card_usage
    )
    return card_table.read()


def stream_hourly_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count attempts, failures, CVV errors and micro payments for each UTC hour of event time."""
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/live_hours"
    table = KeyedTable(spark, f"{folder}/table", ["hour_start"])
    event_time = F.col("timestamp_tr")
    spec = schemas.TRANSACTIONS["train"].needing(
        ["timestamp_tr", "amount", "status", "error_group"]
    )
    hourly_stats = (
        runner.stream_table(spark, data_dir, spec, pace)
        .filter(event_time.isNotNull())
        .withColumns(trouble_flags())
        .groupBy(start_of_hour(event_time).alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            *trouble_counts(),
            F.avg("n_failed").alias("fail_rate"),
            F.zeroifnull(F.sum("amount")).alias("total_amount"),
        )
    )
    runner.run_stream(hourly_stats, table.upsert, f"{folder}/checkpoint", pace)
    return table.read()


def _aggregate_card_usage(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts by card and user, including null users."""
    return attempts.groupBy(_CARD_COLUMN, "id_user").agg(
        F.count("*").alias("n_transactions"), F.min("timestamp_tr").alias("first_use")
    )


def _merge_card_usage(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge existing and new usage aggregates. ``moved`` flags the rows affected by ``updates``."""
    return (
        existing.withColumn("moved", F.lit(False))
        .unionByName(updates.withColumn("moved", F.lit(True)))
        .groupBy(_CARD_COLUMN, "id_user")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.min("first_use").alias("first_use"),
            F.bool_or("moved").alias("moved"),
        )
    )


def _summarize_cards(usage: DataFrame) -> DataFrame:
    """Aggregate usage to one row per card.

    For the window, each task keeps only the two earliest rows per card before the shuffle.
    """
    totals = usage.groupBy(_CARD_COLUMN).agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.count("id_user").alias("users_per_card"),
    )
    shared_since = (
        usage.filter(F.col("id_user").isNotNull() & F.col("first_use").isNotNull())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(_CARD_COLUMN).orderBy("first_use")),
        )
        .filter(F.col("place") == 2)
        .select(_CARD_COLUMN, F.col("first_use").alias("shared_since"))
    )
    return totals.join(shared_since, _CARD_COLUMN, "left")
