"""Match and mismatch flags for the registration, payment and card countries.

Comparisons are not null-safe: a null country never matches, even against another null.
"""

from pyspark.sql import Column

from tillwatch.functions.basics import flag


def geo_match_flags(
    registration: Column, payment: Column, card: Column
) -> dict[str, Column]:
    """Return a match flag per country pair and ``total_geo_mismatch``, set if no pair matches."""
    reg_pay = registration == payment
    reg_card = registration == card
    pay_card = payment == card
    return {
        "match_reg_pay": flag(reg_pay),
        "match_reg_card": flag(reg_card),
        "match_pay_card": flag(pay_card),
        "total_geo_mismatch": 1 - flag(reg_pay | reg_card | pay_card),
    }


def geo_mismatch_flags(
    registration: Column, payment: Column, card: Column
) -> dict[str, Column]:
    """Return a mismatch flag per country pair and the sum of the flags (0, 2 or 3)."""
    reg_pay = 1 - flag(registration == payment)
    card_pay = 1 - flag(card == payment)
    reg_card = 1 - flag(registration == card)
    return {
        "is_reg_pay_mismatch": reg_pay,
        "is_card_pay_mismatch": card_pay,
        "is_reg_card_mismatch": reg_card,
        "geo_mismatch_score": reg_pay + card_pay + reg_card,
    }
