"""Incremental refresh jobs that apply a change feed of new and corrected transactions.

The first run against an output folder performs the initial load. Later runs upsert newer records
from the feed, reading and writing only the buckets of the affected transactions, users and cards.
To support this, each job maintains one table per lookup key.

A job's ``ledger`` tracks the last change applied to each transaction. It is committed last, and
until then all tables are read at their previous version, so a failed run can safely be retried.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.basics import apply_threshold
from tillwatch.models.inputs import LABEL
from tillwatch.models.scoring import score_ensemble
from tillwatch.models.store import resolve_model
from tillwatch.operators import changes
from tillwatch.operators import transaction_features as features
from tillwatch.operators.changes import CARD_COLUMN
from tillwatch.operators.metrics import tune_threshold
from tillwatch.operators.user_features import FEATURE_SOURCES, user_features
from tillwatch.plans.users import read_split
from tillwatch.sources import schemas
from tillwatch.sources.keyed_table import KeyedTable, upsert_rows
from tillwatch.sources.tables import read_table, read_transactions
from tillwatch.workspace import (
    Scratch,
    resolve_job_folder,
    materialize,
    run_concurrently,
)

__all__ = [
    "upsert_transactions",
    "refresh_user_features",
    "refresh_user_scores",
    "refresh_transaction_features",
]

_LEDGER_COLUMNS = ["tx_id", "id_user", CARD_COLUMN, "change_id"]
_USER_TRANSACTION_KEYS = ["id_user", "tx_id"]


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the transactions table, keeping the highest ``change_id`` per key."""
    snapshot_df = changes.with_change_id(read_transactions(spark, data_dir))
    folder = resolve_job_folder(spark, "refresh", output_dir)
    (table,) = _open_tables(
        spark, folder, {"current_transactions": (["tx_id"], lambda: snapshot_df)}
    )
    table.upsert(_read_pending_changes(table, data_dir).select(snapshot_df.columns))
    return table.read()


def refresh_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored features of users affected by the feed and flag them as refreshed."""
    folder = f"{resolve_job_folder(spark, 'refresh', output_dir)}/current_user_features"
    return _refresh_users(spark, data_dir, folder, lambda df: df, lambda df, _: df)


def refresh_user_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore users affected by the feed and return each user's initial and current prediction.

    The threshold is fixed at the initial load, so a prediction changes only if its score does.
    """
    model = resolve_model(spark, data_dir, model_dir)

    def compute_initial_scores(users: DataFrame) -> DataFrame:
        scores = materialize(score_ensemble(users, model.boosters, ["id_user", LABEL]))
        threshold = F.lit(model.threshold or tune_threshold(scores, LABEL, "prob"))
        baseline_columns = {"prob_before": F.col("prob"), "threshold": threshold}
        return scores.select("id_user", "prob").withColumns(baseline_columns)

    def rescore_users(users: DataFrame, existing_df: DataFrame) -> DataFrame:
        scores = score_ensemble(users, model.boosters, ["id_user"]).select(
            "id_user", "prob"
        )
        return scores.join(existing_df.drop("prob"), "id_user")

    folder = f"{resolve_job_folder(spark, 'refresh', output_dir)}/current_user_scores"
    return _refresh_users(
        spark, data_dir, folder, compute_initial_scores, rescore_users
    ).select(
        "id_user",
        "prob_before",
        apply_threshold(F.col("prob_before"), F.col("threshold")).alias(
            "predicted_before"
        ),
        "prob",
        apply_threshold(F.col("prob"), F.col("threshold")).alias("predicted"),
        "threshold",
        "refreshed",
    )


def refresh_transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored card and history features of every row affected by the feed.

    User counts are stored once per card, so a new user of a hot card rewrites a single row.
    """
    source_columns = [*_USER_TRANSACTION_KEYS, CARD_COLUMN, *features.HISTORY_SOURCES]
    snapshot_df = changes.with_change_id(
        read_transactions(spark, data_dir, needs=source_columns)
    )
    ledger, histories, card_users, cards = _open_tables(
        spark,
        f"{resolve_job_folder(spark, 'refresh', output_dir)}/current_transaction_features",
        {
            "ledger": (["tx_id"], lambda: snapshot_df.select(_LEDGER_COLUMNS)),
            "histories": (
                _USER_TRANSACTION_KEYS,
                lambda: features.with_history_features(
                    snapshot_df.select(source_columns)
                ),
            ),
            "card_users": (
                [CARD_COLUMN, "id_user"],
                lambda: changes.get_card_user_pairs(snapshot_df),
            ),
            "cards": ([CARD_COLUMN], lambda: features.users_per_card(snapshot_df)),
        },
    )
    with _update(ledger, data_dir, source_columns) as update:
        pending_df = update.pending
        version = update.version
        merged_df = update.transactions_of(
            update.touched("id_user"), histories, source_columns
        )

        def refresh_card_counts() -> None:
            previous_pairs = changes.get_card_user_pairs(
                pending_df.select("previous.*")
            )
            stale_pairs = previous_pairs.join(
                changes.get_card_user_pairs(merged_df),
                [CARD_COLUMN, "id_user"],
                "left_anti",
            )
            card_users.upsert(
                changes.get_card_user_pairs(pending_df), version, removed=stale_pairs
            )
            affected_cards = update.touched(CARD_COLUMN)
            current_pairs = card_users.rows_with(affected_cards).unionByName(
                affected_cards, allowMissingColumns=True
            )
            cards.upsert(features.users_per_card(current_pairs), version)

        def refresh_histories() -> None:
            histories.upsert(
                features.with_history_features(merged_df),
                version,
                changes.get_reassigned_keys(pending_df),
            )

        run_concurrently(spark, refresh_card_counts, refresh_histories)
    # Both sides are stored tables, so Spark's skew join handling splits hot cards across tasks.
    joined_df = histories.read().join(cards.read(), CARD_COLUMN, "left")
    return joined_df.select(
        "tx_id", "id_user", "users_per_card", *features.HISTORY_FEATURES
    )


@dataclass(frozen=True)
class _Update:
    """A run's pending changes and the version used for all of its table writes."""

    pending: DataFrame
    version: int
    scratch: Scratch

    def touched(self, key: str) -> DataFrame:
        return self.scratch.store(changes.touched(self.pending, key))

    def transactions_of(
        self, users: DataFrame, transactions_by_user: KeyedTable, columns: Sequence[str]
    ) -> DataFrame:
        """Return all changed transactions plus the unchanged transactions of ``users``."""
        existing_df = transactions_by_user.rows_with(users, before=self.version)
        return self.scratch.store(
            upsert_rows(existing_df, self.pending, ["tx_id"]).select(*columns)
        )


@contextmanager
def _update(
    ledger: KeyedTable, data_dir: str, needs: Sequence[str]
) -> Iterator[_Update]:
    """Yield the pending changes and commit them to the ledger if the block succeeds."""
    with Scratch() as scratch:
        pending_df = scratch.store(_read_pending_changes(ledger, data_dir, needs))
        yield _Update(pending_df, ledger.next_version(), scratch)
        ledger.upsert(pending_df.select(_LEDGER_COLUMNS))


def _refresh_users(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    first_rows: Callable[[DataFrame], DataFrame],
    new_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally refresh a table derived from each user's features and existing row."""
    users, transactions = read_split(spark, data_dir)
    snapshot_df = changes.with_change_id(transactions)
    source_columns = [
        name
        for name in snapshot_df.columns
        if name in (*_USER_TRANSACTION_KEYS, *FEATURE_SOURCES)
    ]

    def build_initial_table() -> DataFrame:
        return first_rows(user_features(users, snapshot_df)).withColumn(
            "refreshed", F.lit(False)
        )

    ledger, transactions_by_user, user_table = _open_tables(
        spark,
        folder,
        {
            "ledger": (["tx_id"], lambda: snapshot_df.select(_LEDGER_COLUMNS)),
            "transactions": (
                _USER_TRANSACTION_KEYS,
                lambda: snapshot_df.select(source_columns),
            ),
            "users": (["id_user"], build_initial_table),
        },
    )
    with _update(ledger, data_dir, source_columns) as update:
        affected_users = update.touched("id_user")
        version = update.version
        merged_df = update.transactions_of(
            affected_users, transactions_by_user, source_columns
        )
        # A literal ID range filter is pushed down to the scan, which skips most row groups.
        in_id_range = F.col("id_user").between(
            *affected_users.agg(F.min("id_user"), F.max("id_user")).first()
        )
        features_df = user_features(
            users.filter(in_id_range).join(affected_users, "id_user", "left_semi"),
            merged_df,
        )
        updated_df = new_rows(
            features_df, user_table.rows_with(affected_users, before=version)
        )
        run_concurrently(
            spark,
            lambda: user_table.upsert(
                updated_df.withColumn("refreshed", F.lit(True)), version
            ),
            lambda: transactions_by_user.upsert(
                merged_df, version, changes.get_reassigned_keys(update.pending)
            ),
        )
    return user_table.read()


def _open_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, tuple[list[str], Callable[[], DataFrame]]],
) -> list[KeyedTable]:
    """Open each named table with its key columns, loading its initial rows if it does not exist."""

    def open_or_create(
        name: str, keys: list[str], first_rows: Callable[[], DataFrame]
    ) -> KeyedTable:
        table = KeyedTable(spark, f"{folder}/{name}", keys)
        if not table.exists():
            table.upsert(first_rows())
        return table

    return run_concurrently(
        spark, *[partial(open_or_create, name, *spec) for name, spec in tables.items()]
    )


def _read_pending_changes(
    table: KeyedTable, data_dir: str, needs: Sequence[str] | None = None
) -> DataFrame:
    spec = schemas.TRANSACTION_FEED.needing(needs and ["change_id", *needs])
    feed = read_table(table.spark, data_dir, spec)
    return changes.get_pending_changes(table.rows_with(feed), feed)
