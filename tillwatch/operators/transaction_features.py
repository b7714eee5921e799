"""The 20 transaction-level features.

``users_per_card`` and ``amount_vs_user_avg`` include later rows, so they are not point-in-time
correct; :func:`build_point_in_time_features` computes them as of each transaction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import payments, times
from tillwatch.functions.basics import flag
from tillwatch.functions.geography import geo_mismatch_flags
from tillwatch.functions.identity import UNKNOWN_TEXT, identity_signals
from tillwatch.operators.frames import fill_missing, project
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import (
    max_before,
    with_running_totals,
    sum_before,
    group_sum,
    cumulative_sum,
)
from tillwatch.operators.slicing import Slicing
from tillwatch.workspace import materialize

TRANSACTION_FEATURES = (
    "is_reg_pay_mismatch",
    "is_card_pay_mismatch",
    "is_reg_card_mismatch",
    "geo_mismatch_score",
    "email_domain",
    "email_digits_count",
    "name_in_email",
    "is_suspicious_cardholder",
    "users_per_card",
    "is_prepaid_card",
    "mins_since_reg",
    "seconds_since_last_trans",
    "trans_hour",
    "trans_day_of_week",
    "is_micro_payment",
    "is_round_amount",
    "amount_vs_user_avg",
    "user_trans_sequence",
    "cumulative_fails_before",
    "has_cvv_error_history",
)
NUMERIC_TRANSACTION_FEATURES = tuple(
    name for name in TRANSACTION_FEATURES if name != "email_domain"
)
HISTORY_FEATURES = (
    "seconds_since_last_trans",
    "amount_vs_user_avg",
    "user_trans_sequence",
    "cumulative_fails_before",
    "has_cvv_error_history",
)

# Transaction columns required by the history features, excluding the ID columns.
HISTORY_SOURCES = ("timestamp_tr", "amount", "status", "error_group")

# String columns whose nulls are replaced with a placeholder in the feature table.
NULL_FILL_COLUMNS = ("card_holder", "email", "card_type", "status", "error_group")

# The value of ``seconds_since_last_trans`` when there is no previous timestamp.
NO_GAP_SENTINEL = -1.0


def event_order(*tie_breakers: Column) -> list[Column]:
    """Return the event sort keys: timestamp (nulls last), ``tie_breakers``, then ``tx_id``."""
    return [
        times.time_key_nulls_last(F.col("timestamp_tr")),
        *tie_breakers,
        F.col("tx_id"),
    ]


def slice_histories(transactions: DataFrame, *tie_breakers: Column) -> Slicing:
    """Split the histories of hot users into contiguous slices to mitigate skew."""
    return Slicing.measure(transactions, ["id_user"], event_order(*tie_breakers))


def slice_cards(transactions: DataFrame) -> Slicing:
    """Split the rows of hot cards into slices to mitigate skew in joins on the card key."""
    return Slicing.measure(transactions, ["card_mask_hash"], [F.col("tx_id")])


def slice_histories_and_cards(
    transactions: DataFrame, *tie_breakers: Column
) -> list[Slicing]:
    """Compute :func:`slice_histories` and :func:`slice_cards` in a single pass."""
    groupings = [
        (["id_user"], event_order(*tie_breakers)),
        (["card_mask_hash"], [F.col("tx_id")]),
    ]
    return Slicing.measure_together(transactions, groupings, count_first=False)


def row_level_features() -> dict[str, Column]:
    """Return the 14 feature expressions that use only a transaction and its user columns."""
    timestamp = F.col("timestamp_tr")
    amount = F.col("amount")
    return {
        **geo_mismatch_flags(
            F.col("reg_country"), F.col("payment_country"), F.col("card_country")
        ),
        **identity_signals(F.col("card_holder"), F.col("email")),
        "is_prepaid_card": payments.is_prepaid_card(F.col("card_type")),
        "mins_since_reg": times.minutes_between(F.col("timestamp_reg"), timestamp),
        "trans_hour": times.hour_of_day(timestamp),
        "trans_day_of_week": times.day_of_week(timestamp),
        "is_micro_payment": payments.is_micro_payment(amount),
        "is_round_amount": payments.is_round_amount(amount),
    }


def with_history_features(
    transactions: DataFrame,
    feature_names: Sequence[str] = HISTORY_FEATURES,
    slicing: Slicing | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the requested user history features with a single shuffle and sort.

    Rows with a null user ID get -1 for ``seconds_since_last_trans`` and null for the rest.
    ``has_cvv_error_history`` is 0 on a row that is itself a CVV error, even after earlier ones.
    See :func:`~tillwatch.operators.running.with_running_totals` for ``source``.
    """
    amount = F.col("amount")
    epoch_micros = F.unix_micros("timestamp_tr")
    cvv_error = payments.is_cvv_error(F.col("error_group"))
    aggregates = {
        # Rows are sorted by time, so the max preceding timestamp is the previous row's.
        "_previous_time": max_before(epoch_micros),
        "_rows_before": sum_before(F.lit(1)),
        "_fails_before": sum_before(payments.not_approved(F.col("status"))),
        "_cvv_errors_before": sum_before(cvv_error),
        "_amount_total": group_sum(amount),
        "_amount_count": group_sum(flag(amount.isNotNull())),
    }
    feature_exprs = {
        "seconds_since_last_trans": (epoch_micros - F.col("_previous_time"))
        / times.MICROS_PER_SECOND,
        "amount_vs_user_avg": payments.ratio_to_mean(
            amount, F.col("_amount_total"), F.col("_amount_count")
        ),
        "user_trans_sequence": F.col("_rows_before") + 1,
        "cumulative_fails_before": F.col("_fails_before"),
        "has_cvv_error_history": flag(
            (F.col("_cvv_errors_before") > 0) & (cvv_error == 0)
        ),
    }
    has_user = F.col("id_user").isNotNull()
    history = (
        with_running_totals(
            transactions, slicing or slice_histories(transactions), aggregates, source
        )
        .withColumns(
            {name: F.when(has_user, feature_exprs[name]) for name in feature_names}
        )
        .drop(*aggregates)
    )
    return fill_missing(history, ["seconds_since_last_trans"], NO_GAP_SENTINEL)


def users_per_card(transactions: DataFrame) -> DataFrame:
    """Return the exact distinct user count for each card."""
    return (
        transactions.filter(F.col("card_mask_hash").isNotNull())
        .groupBy("card_mask_hash")
        .agg(F.count_distinct("id_user").alias("users_per_card"))
    )


def with_users_per_card(
    transactions: DataFrame, card_slicing: Slicing | None = None
) -> DataFrame:
    """Add the card's distinct user count to each transaction, or null if the card is null."""
    df = transactions.drop("users_per_card")
    return lookup_join(df, users_per_card(df), card_slicing or slice_cards(df))


def with_card_and_history_features(transactions: DataFrame) -> DataFrame:
    """Add the six cross-row features, using one shuffle by card and one by user."""
    user_slicing, card_slicing = slice_histories_and_cards(transactions)
    with_user_counts = with_users_per_card(transactions, card_slicing)
    return with_history_features(
        with_user_counts, slicing=user_slicing, source=transactions
    )


def with_row_level_features(merged: DataFrame) -> DataFrame:
    """Add the row-level features to rows that already have user, history and card columns."""
    base_columns = [name for name in merged.columns if name not in TRANSACTION_FEATURES]
    filled = fill_missing(merged, NULL_FILL_COLUMNS, UNKNOWN_TEXT)
    return project(
        filled.withColumns(row_level_features()), [*base_columns, *TRANSACTION_FEATURES]
    )


def build_transaction_features(merged: DataFrame) -> DataFrame:
    """Add all 20 features to transactions already joined with their user columns."""
    return with_row_level_features(with_card_and_history_features(merged))


def build_sorted_transaction_features(merged: DataFrame) -> DataFrame:
    """Return :func:`build_transaction_features` output sorted by user (nulls last) and time.

    The sort reuses the history window's range partitioning on user and slice, adding no shuffle.
    """
    user_slicing, card_slicing = slice_histories_and_cards(merged)
    range_keys = [F.asc_nulls_last("id_user"), F.col(user_slicing.column)]
    partitioned = user_slicing.tag(
        with_users_per_card(merged, card_slicing)
    ).repartitionByRange(*range_keys)
    history = with_history_features(partitioned, slicing=user_slicing, source=merged)
    return with_row_level_features(
        history.orderBy(*range_keys, *user_slicing.order).drop(user_slicing.column)
    )


def build_point_in_time_features(transactions: DataFrame) -> DataFrame:
    """Compute card-sharing and relative-amount features as of each transaction, without look-ahead.

    Running distinct counts are cumulative sums of a first-occurrence flag per (user, card) pair.
    """
    user = F.col("id_user")
    card = F.col("card_mask_hash")
    amount = F.col("amount")
    first_occurrences = (
        transactions.filter(user.isNotNull() & card.isNotNull())
        .groupBy(user, card)
        .agg(F.min(F.struct(event_order()))["tx_id"].alias("tx_id"))
        .select("tx_id", F.lit(1).alias("first_meeting"))
    )
    events = transactions.select("tx_id", user, card, "timestamp_tr", amount)
    events = materialize(events.join(first_occurrences, "tx_id", "left"))
    running_pair_count = cumulative_sum(F.col("first_meeting"))

    card_slicing = Slicing.measure(transactions, ["card_mask_hash"], event_order())
    with_user_counts = with_running_totals(
        events, card_slicing, {"users": running_pair_count}
    )
    user_aggregates = {
        "cards": running_pair_count,
        "amount_total": cumulative_sum(amount),
        "amount_count": cumulative_sum(flag(amount.isNotNull())),
    }
    amount_ratio = payments.ratio_to_mean(
        amount, F.col("amount_total"), F.col("amount_count")
    )
    return with_running_totals(
        with_user_counts, slice_histories(transactions), user_aggregates, events
    ).select(
        "tx_id",
        F.when(card.isNotNull(), F.col("users")).alias("users_per_card_so_far"),
        F.when(user.isNotNull(), F.col("cards")).alias("unique_cards_so_far"),
        F.when(user.isNotNull(), amount_ratio).alias("amount_vs_avg_so_far"),
    )
