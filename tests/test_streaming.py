"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import shutil
import time
from collections import Counter
from datetime import UTC, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import awkward_data
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_records,
    override_spark_conf,
)
from tillwatch.cli import JOBS
from tillwatch.sources.schemas import SchemaError
from tillwatch.streaming import runner

STREAMED_TABLES = {
    "stream_csv_intake": "transaction_lines",
    "stream_transaction_flags": "transaction_feed",
    "stream_user_features": "train_transactions",
    "stream_user_scores": "test_transactions",
    "stream_user_history": "train_transactions",
    "stream_users_per_card": "train_transactions",
    "stream_hourly_failures": "train_transactions",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def prepare_inputs_without_table(table, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.*"))
    (data_dir / f"{table}.parquet").mkdir()
    return data_dir, pq.read_table(f"{awkward_dir}/{table}.parquet")


def inject_failure_before_commit(monkeypatch):
    """Patch the runner to fail after writing a micro-batch but before Spark commits it."""
    run_stream = runner.run_stream

    def run_failing_stream(stream, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        run_stream(stream, write_then_fail, *args)

    monkeypatch.setattr(runner, "run_stream", run_failing_stream)


def test_card_stream_writes_one_file_per_bucket_without_state_store(
    spark, tiny_sample_dir, tmp_path
):
    JOBS["stream_users_per_card"](spark, tiny_sample_dir, str(tmp_path))
    output_dir = tmp_path / "live_cards"
    for table in ("uses", "table"):
        file_counts = Counter(
            path.parent for path in output_dir.glob(f"{table}/*/_bucket=*/*.parquet")
        )
        assert set(file_counts.values()) == {1}
    assert not list(output_dir.glob("checkpoint/state/*"))


def test_card_stream_aggregates_late_duplicate_and_incomplete_rows(
    spark, awkward_dir, tmp_path
):
    data_dir, source = prepare_inputs_without_table(
        "train_transactions", awkward_dir, tmp_path
    )
    timestamps = {None: None} | {
        day: datetime(2025, 1, day, tzinfo=UTC) for day in range(1, 10)
    }

    def process_batch(*transactions):
        records = [
            {
                "tx_id": 1,
                "card_mask_hash": card,
                "id_user": user,
                "timestamp_tr": timestamps[day],
            }
            for card, user, day in transactions
        ]
        awkward_data.append_parquet_file(
            data_dir, "train_transactions", source.from_pylist(records, source.schema)
        )
        cards = JOBS["stream_users_per_card"](
            spark, str(data_dir), str(tmp_path / "out")
        )
        return sorted(tuple(card.values()) for card in collect_records(cards))

    # The cards and payments are synthetic test data.
    initial = process_batch(
        ("a", 1, 5), ("a", 1, 5), ("a", 2, 7), ("a", 3, None), ("", None, 1)
    )
    assert initial == [("", 1, 0, None), ("a", 4, 3, timestamps[7])]
    assert process_batch((None, 1, 1)) == initial
    after_late_rows = process_batch(
        ("a", 2, 3), ("a", None, 1), ("", None, 2), ("", 1, 4)
    )
    assert after_late_rows == [("", 3, 1, None), ("a", 6, 3, timestamps[5])]
    after_tied_rows = process_batch(("a", 3, 3), ("a", 2, None), ("a", None, 1))
    assert after_tied_rows == [("", 3, 1, None), ("a", 9, 3, timestamps[3])]


def test_stream_rejects_source_with_missing_column(spark, awkward_dir, tmp_path):
    data_dir, source = prepare_inputs_without_table(
        "train_transactions", awkward_dir, tmp_path
    )
    awkward_data.append_parquet_file(
        data_dir, "train_transactions", source.drop("status")
    )
    with pytest.raises(SchemaError, match="status"):
        JOBS["stream_hourly_failures"](spark, str(data_dir))


def test_streaming_csv_ingestion_matches_batch_load(spark, awkward_dir, tmp_path):
    JOBS["stream_csv_intake"](spark, awkward_dir, str(tmp_path))
    valid_df, rejected_df = (
        runner.read_appended(spark, str(tmp_path / "csv_intake" / name))
        for name in ("transactions", "quarantine")
    )
    expected_rejected = run_sql_definition(awkward_dir, "quarantine_csv_lines")
    assert_same_rows(valid_df, run_sql_definition(awkward_dir, "read_transaction_csv"))
    assert_same_rows(
        rejected_df, expected_rejected.filter(pc.field("source") == "transactions")
    )
