"""Streaming jobs that maintain per-user feature and fraud score tables."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.scoring import predict_user_labels
from tillwatch.models.store import resolve_model
from tillwatch.operators import user_features as features
from tillwatch.operators.metrics import DEFAULT_THRESHOLD
from tillwatch.sources import schemas
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.tables import read_users
from tillwatch.streaming import runner
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tillwatch.workspace import resolve_job_folder

__all__ = ["stream_user_features", "stream_user_scores"]


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each training user's 17 features as transactions arrive."""
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/live_user_features"
    return _run_user_stream(spark, data_dir, "train", lambda df: df, folder, pace)


def stream_user_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore test users with the saved ensemble whenever their transactions arrive.

    The default threshold is used if the model was saved without one.
    """
    model = resolve_model(spark, data_dir, model_dir)
    model = replace(model, threshold=model.threshold or DEFAULT_THRESHOLD)

    def score_users(df: DataFrame) -> DataFrame:
        return predict_user_labels(df, model, ["trans_count"]).drop("threshold")

    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/live_user_scores"
    return _run_user_stream(spark, data_dir, "test", score_users, folder, pace)


def build_running_user_aggregates(transactions: DataFrame) -> DataFrame:
    """Build the streaming aggregation that the user features are derived from.

    Per-user state has a fixed size. Distinct cards, countries and errors are separate state
    entries, distributed across partitions; each increments its distinct count on first occurrence.
    """
    new_values = runner.deduplicate_stream(
        features.unpivot_distinct_count_columns(transactions)
    )
    return (
        transactions.filter(F.col("id_user").isNotNull())
        .unionByName(new_values, allowMissingColumns=True)
        .groupBy("id_user")
        .agg(
            *features.spending_aggregates(),
            *features.activity_aggregates(),
            *features.distinct_count_aggregates(),
        )
    )


def _run_user_stream(
    spark: SparkSession,
    data_dir: str,
    split: str,
    finish: Callable[[DataFrame], DataFrame],
    folder: str,
    pace: TriggerConfig,
) -> DataFrame:
    users = read_users(spark, data_dir, split, features.FEATURE_SOURCES)
    table = KeyedTable(spark, f"{folder}/table", ["id_user"])

    def write_batch(aggregates: DataFrame, batch_id: int) -> None:
        # The first batch writes all users; later batches only those whose aggregates changed.
        how = "inner" if table.exists(before=batch_id) else "left"
        table.upsert(
            finish(features.build_features_from_aggregates(users, aggregates, how)),
            batch_id,
        )

    spec = schemas.TRANSACTIONS[split].needing(
        ["tx_id", "id_user", *features.FEATURE_SOURCES]
    )
    transactions = runner.stream_table(spark, data_dir, spec, pace)
    runner.run_stream(
        build_running_user_aggregates(transactions),
        write_batch,
        f"{folder}/checkpoint",
        pace,
    )
    return table.read()
