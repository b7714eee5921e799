"""Detection of bursts of rapid attempts by one user, a typical sign of card testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import flag
from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.risk import trouble_counts, trouble_flags
from tillwatch.operators.running import max_before, with_running_totals, cumulative_sum
from tillwatch.operators.transaction_features import slice_histories

MAX_GAP_SECONDS = 300


def find_bursts(
    transactions: DataFrame, max_gap_seconds: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize attempts by user and return one row per burst of two or more attempts.

    Consecutive attempts in a burst are at most ``max_gap_seconds`` apart. Rows with a null user or
    timestamp are dropped. Burst IDs are a sliced running count of burst starts, because a session
    window would send all of a hot user's rows to one task.
    """
    micros = F.unix_micros("timestamp_tr")
    flags = trouble_flags()
    events = (
        transactions.filter(
            F.col("id_user").isNotNull() & F.col("timestamp_tr").isNotNull()
        )
        .withColumns(flags)
        .select("tx_id", "id_user", "timestamp_tr", "card_mask_hash", *flags)
    )
    slicing = slice_histories(events)
    lagged = with_running_totals(
        slicing.tag(events), slicing, {"previous_time": max_before(micros)}
    )
    within_gap = flag(
        micros - F.col("previous_time") <= max_gap_seconds * MICROS_PER_SECOND
    )
    sessionized = with_running_totals(
        lagged, slicing, {"burst": cumulative_sum(1 - within_gap)}
    )
    return (
        sessionized.groupBy("id_user", "burst")
        .agg(
            F.max(F.when(within_gap == 0, F.col("tx_id"))).alias("first_tx_id"),
            F.min("timestamp_tr").alias("started_at"),
            F.max("timestamp_tr").alias("ended_at"),
            F.count("*").alias("n"),
            F.count_distinct("card_mask_hash").alias("n_cards"),
            *trouble_counts(),
        )
        .filter(F.col("n") > 1)
        .select(
            "first_tx_id", "id_user", "started_at", "ended_at", "n", "n_cards", *flags
        )
    )
