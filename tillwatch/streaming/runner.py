"""Helpers for reading tables as streams and running ``foreachBatch`` queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import folders, schemas
from tillwatch.sources.literals import create_small_dataframe

# State grows with user and card counts, so store it on disk unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval``, the job processes all available files and returns. With one, such as
    ``"1 minute"``, it polls for new files at that interval until stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, data_dir: str, spec: schemas.TableSpec, pace: TriggerConfig
) -> DataFrame:
    """Read a Parquet table as a stream, after validating the schema of any existing files."""
    path = f"{data_dir}/{spec.name}.parquet"
    if spark.read.schema(spec.schema).parquet(path).inputFiles():
        schemas.conform(spark.read.parquet(path), spec)
    # Use a glob pattern so that the source can be a single file or a directory.
    pattern = f"{data_dir}/{{{spec.name}.parquet}}"
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default, Spark ignores files that are a week older than the newest it has seen.
    return schemas.conform(reader.option("maxFileAge", "36500d").parquet(pattern), spec)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot row would be shuffled
    to one task. Deduplicating within each Arrow batch first avoids that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: TriggerConfig,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch ID.

    On restart the last batch is replayed with the same ID, so ``write_batch`` must be idempotent
    and overwrite its earlier output for that ID. A source with no files yet produces an empty
    batch 0, later overwritten in the same way, so that the output exists from the start.

    ``condense`` is applied to each batch before caching, so a writer that needs only aggregates
    avoids caching the raw rows.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        rows = condense(rows)
        # Evaluate every partition once to commit the state, however often the writer reads them.
        try:
            rows.persist().count()
            write_batch(rows, batch_id)
        finally:
            rows.unpersist()

    spark = stream.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_defaults(spark):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not folders.count_matches(spark, f"{checkpoint}/offsets/[0-9]*"):
        write_batch(condense(create_small_dataframe(spark, [], stream.schema)), 0)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently add a batch to an append-only table by overwriting its partition."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`."""
    return spark.read.parquet(path).drop("batch")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults while a query starts and copies the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
