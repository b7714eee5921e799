"""Tests that incremental refresh matches a full recompute across batching, replays and failures."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import awkward_data
from tests.support import assert_same_rows, run_sql_definition
from tillwatch.cli import JOBS
from tillwatch.plans import refresh
from tillwatch.sources.keyed_table import KeyedTable

INPUTS = (
    "train_users",
    "test_users",
    "train_transactions",
    "test_transactions",
    "transaction_feed",
)


class UpdateCompleted(Exception):
    """Raised to stop a job after it updates its tables but before it returns their contents."""


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


def write_inputs_with_feed(awkward_dir, data_dir, feed):
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("transaction_feed.*")
    )
    awkward_data.append_parquet_file(data_dir, "transaction_feed", feed)
    return str(data_dir)


@pytest.fixture
def feed(awkward_dir):
    return pq.read_table(f"{awkward_dir}/transaction_feed.parquet").sort_by("change_id")


@pytest.mark.parametrize(
    "name", ["refresh_user_features", "refresh_transaction_features"]
)
def test_failure_before_ledger_upsert_does_not_affect_next_run(
    spark, awkward_dir, tmp_path, monkeypatch, feed, name
):
    job = getattr(refresh, name)
    output_dir = str(tmp_path / "out")
    upsert = KeyedTable.upsert

    def fail_on_ledger_upsert(table, *args, **kwargs):
        if table.keys == ["tx_id"] and table.exists():
            raise RuntimeError("stopped by the test")
        upsert(table, *args, **kwargs)

    aborted_changes = [
        change | {"id_user": 1, "card_mask_hash": "withdrawn"}
        for change in feed.to_pylist()
    ]
    aborted_dir = write_inputs_with_feed(
        awkward_dir, tmp_path / "data", feed.from_pylist(aborted_changes, feed.schema)
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", fail_on_ledger_upsert)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            job(spark, aborted_dir, output_dir)
    assert_same_rows(
        job(spark, awkward_dir, output_dir), run_sql_definition(awkward_dir, name)
    )
