"""Change data capture: find how a feed of transaction upserts affects the derived tables.

Changes already applied to the stored transactions are skipped, so applying a feed is
idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.schemas import TRANSACTION_SCHEMA

CARD_COLUMN = "card_mask_hash"


def with_change_id(transactions: DataFrame) -> DataFrame:
    """Select the transaction columns and add ``change_id``, null until a change is applied."""
    null_change_id = F.lit(None).cast("long").alias("change_id")
    return transactions.select(*TRANSACTION_SCHEMA.names, null_change_id)


def get_pending_changes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest change per transaction, unless it or a later one is already applied.

    ``previous`` holds the stored row's user and card, and is null for a new transaction.
    """
    latest_first = Window.partitionBy("tx_id").orderBy(F.desc("change_id"))
    latest = feed.withColumn("_age", F.row_number().over(latest_first)).filter(
        F.col("_age") == 1
    )
    existing = stored.select(
        "tx_id",
        F.col("change_id").alias("_applied"),
        F.struct("id_user", CARD_COLUMN).alias("previous"),
    )
    return (
        latest.join(existing, "tx_id", "left")
        .filter(F.col("_applied").isNull() | (F.col("change_id") > F.col("_applied")))
        .select(*TRANSACTION_SCHEMA.names, "change_id", "previous")
    )


def touched(pending: DataFrame, key: str) -> DataFrame:
    """Return the distinct users or cards affected by the changes, both old and new values."""
    affected_keys = F.explode(F.array(key, f"previous.{key}")).alias(key)
    return pending.select(affected_keys).dropna().distinct()


def get_reassigned_keys(pending: DataFrame) -> DataFrame:
    """Return the previous ``(id_user, tx_id)`` of each transaction whose user changes."""
    same_user = F.col("id_user").eqNullSafe(F.col("previous.id_user"))
    return pending.filter(F.col("previous").isNotNull() & ~same_user).select(
        "previous.id_user", "tx_id"
    )


def get_card_user_pairs(transactions: DataFrame) -> DataFrame:
    """Return the distinct non-null (card, user) pairs."""
    return transactions.select(CARD_COLUMN, "id_user").dropna().distinct()
