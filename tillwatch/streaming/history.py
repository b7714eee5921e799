"""Streaming job that maintains per-transaction history features, handling late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.payments import is_cvv_error, not_approved
from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators import transaction_features as features
from tillwatch.operators.joins import lookup_join
from tillwatch.sources import schemas
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming import runner
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tillwatch.workspace import Scratch, resolve_job_folder

__all__ = ["stream_user_history"]

_EVENT_COLUMNS = ["tx_id", "id_user", "timestamp_tr", "amount", "status", "error_group"]
_FEATURES = [
    "seconds_since_last_trans",
    "user_trans_sequence",
    "cumulative_fails_before",
    "has_cvv_error_history",
]


def stream_user_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain time gap, sequence number and failure history features, correcting for late data."""
    folder = f"{resolve_job_folder(spark, 'stream', output_dir)}/live_user_history"
    table = KeyedTable(spark, f"{folder}/table", ["id_user", "tx_id"])

    def write_batch(new_events: DataFrame, batch_id: int) -> None:
        if table.exists(before=batch_id):
            with Scratch() as scratch:
                existing = scratch.store(table.rows_with(new_events, before=batch_id))
                table.upsert(extend_history(existing, new_events), batch_id)
        else:
            table.upsert(
                features.with_history_features(new_events, _FEATURES), batch_id
            )

    spec = schemas.TRANSACTIONS["train"].needing(_EVENT_COLUMNS)
    events = runner.stream_table(spark, data_dir, spec, pace).select(_EVENT_COLUMNS)
    runner.run_stream(events, write_batch, f"{folder}/checkpoint", pace)
    return table.read().select("tx_id", "id_user", *_FEATURES)


def extend_history(existing: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compute history features for new events and any existing rows that follow them.

    Rows before a user's earliest new event are unaffected. They are aggregated into one summary
    that seeds the features of the later rows, which avoids re-sorting a long history.
    """
    sort_key = F.struct(features.event_order())
    micros = F.unix_micros("timestamp_tr")
    cvv_error = is_cvv_error(F.col("error_group"))
    existing = existing.select(_EVENT_COLUMNS)
    slicing = features.slice_histories(existing.unionByName(new_events))

    earliest = new_events.groupBy("id_user").agg(F.min(sort_key).alias("first_arrival"))
    history = lookup_join(existing, earliest, slicing, "inner")
    is_unaffected = sort_key < F.col("first_arrival")
    summaries = (
        history.filter(is_unaffected)
        .groupBy("id_user")
        .agg(
            F.count("*").alias("settled_rows"),
            F.sum(not_approved(F.col("status"))).alias("settled_fails"),
            F.max(cvv_error).alias("settled_cvv_error"),
            F.max(micros).alias("settled_until"),
        )
    )
    affected = (
        history.filter(~is_unaffected).select(_EVENT_COLUMNS).unionByName(new_events)
    )
    recomputed = features.with_history_features(
        slicing.tag(affected), _FEATURES, slicing
    )

    gap, sequence, fails, cvv_history = map(F.col, _FEATURES)
    first_gap = F.when(
        sequence == 1, (micros - F.col("settled_until")) / MICROS_PER_SECOND
    )
    corrected = [
        F.coalesce(first_gap, gap),
        sequence + F.zeroifnull("settled_rows"),
        fails + F.zeroifnull("settled_fails"),
        F.greatest(cvv_history, F.col("settled_cvv_error") - cvv_error),
    ]
    return (
        lookup_join(recomputed, summaries, slicing)
        .withColumns(dict(zip(_FEATURES, corrected, strict=True)))
        .select(*_EVENT_COLUMNS, *_FEATURES)
    )
