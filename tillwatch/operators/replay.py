"""Payment history replay: point-in-time user features per attempt and the resulting alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import flag, safe_rate
from tillwatch.functions.payments import is_fail, is_success
from tillwatch.functions.times import minutes_between
from tillwatch.operators import user_features
from tillwatch.operators.frames import fill_missing, project
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import max_before, with_running_totals, cumulative_sum
from tillwatch.operators.slicing import Slicing
from tillwatch.operators.transaction_features import event_order, slice_histories
from tillwatch.operators.user_features import (
    DISTINCT_COUNT_COLUMNS,
    NUMERIC_USER_FEATURES,
)
from tillwatch.workspace import materialize


def compute_features_per_attempt(
    users: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute user features as of each payment attempt by a known user.

    Each row has the user's columns and features, plus ``tx_id`` and the ``paid`` amount. Features
    are running totals over one sliced window, so per-row cost does not grow with history length.
    """
    events = materialize(
        _with_first_occurrence_flags(transactions.filter(F.col("id_user").isNotNull()))
    )
    amount = F.col("amount")
    status = F.col("status")
    event_time = F.col("timestamp_tr")
    aggregates = {
        "trans_count": cumulative_sum(F.lit(1)),
        "total_amount": cumulative_sum(amount),
        "fail_count": cumulative_sum(is_fail(status)),
        "success_count": cumulative_sum(is_success(status)),
        **{
            name: cumulative_sum(F.col(f"new_{name}"))
            for name in DISTINCT_COUNT_COLUMNS
        },
        "_amounts": cumulative_sum(flag(amount.isNotNull())),
        "_previous_time": max_before(event_time),
    }
    user_slicing = slice_histories(events)
    running_totals = with_running_totals(
        user_slicing.tag(events), user_slicing, aggregates
    ).select(
        *["tx_id", "id_user", user_slicing.column, *aggregates],
        F.when(is_success(status) == 1, amount).alias("paid"),
        F.greatest(event_time, "_previous_time").alias("_latest_time"),
    )

    # Features derived from the first attempt never change, so compute them once per user.
    first_times = events.groupBy("id_user").agg(F.min(event_time).alias("_first_time"))
    final_features = user_features.user_features(
        users.drop("tx_id", "paid"), transactions
    )
    joined = lookup_join(
        running_totals,
        final_features.drop(*aggregates).join(first_times, "id_user"),
        user_slicing,
        "inner",
    )
    derived_features = {
        "mean_amount": F.try_divide("total_amount", "_amounts"),
        "success_rate": safe_rate(F.col("success_count"), F.col("trans_count")),
        "activity_duration_mins": minutes_between(
            F.col("_first_time"), F.col("_latest_time")
        ),
    }
    result = project(
        joined.withColumns(derived_features), ["tx_id", "paid", *final_features.columns]
    )
    return fill_missing(result, NUMERIC_USER_FEATURES, 0)


def summarize_alerts(predictions: DataFrame, threshold: float) -> DataFrame:
    """Summarize each user's alert count, first alert and amount paid after that alert.

    ``predictions`` holds the scored attempts and should already be materialized.
    """
    prob = F.col("prob")
    attempt_number = F.col("trans_count")
    alert = F.struct(attempt_number.alias("sequence"), "tx_id", prob)
    summaries = predictions.groupBy("id_user").agg(
        F.count_if(prob >= threshold).alias("n_alerts"),
        F.min(F.when(prob >= threshold, alert)).alias("alert"),
        F.max(prob).alias("peak_prob"),
        F.max_by(prob, attempt_number).alias("final_prob"),
    )
    first_alerts = summaries.filter(F.col("alert").isNotNull()).select(
        "id_user", "alert.sequence"
    )
    paid_after_alert = F.when(attempt_number > F.col("sequence"), F.col("paid"))
    losses = (
        lookup_join(
            predictions,
            first_alerts,
            Slicing.measure(predictions, ["id_user"], [attempt_number]),
            "inner",
        )
        .groupBy("id_user")
        .agg(F.coalesce(F.sum(paid_after_alert), F.lit(0.0)).alias("amount_after"))
    )
    return summaries.join(losses, "id_user", "left").select(
        "id_user",
        "n_alerts",
        *[
            F.col("alert")[name].alias(f"alert_{name}")
            for name in ("tx_id", "sequence", "prob")
        ],
        *["amount_after", "peak_prob", "final_prob"],
    )


def _with_first_occurrence_flags(transactions: DataFrame) -> DataFrame:
    """Add ``new_<count>`` flags for each user's first attempt with a card, country or error."""
    exploded_values = F.posexplode(F.array(*DISTINCT_COUNT_COLUMNS.values())).alias(
        "kind", "value"
    )
    first_occurrences = (
        transactions.select(
            "id_user", F.struct(event_order()).alias("place"), exploded_values
        )
        .filter(F.col("value").isNotNull())
        .groupBy("id_user", "kind", "value")
        .agg(F.min("place")["tx_id"].alias("tx_id"))
        .groupBy("tx_id")
        .agg(*user_features.distinct_count_aggregates())
        .withColumnsRenamed({name: f"new_{name}" for name in DISTINCT_COUNT_COLUMNS})
    )
    events = transactions.select("tx_id", "id_user", "timestamp_tr", "amount", "status")
    return events.join(first_occurrences, "tx_id", "left")
