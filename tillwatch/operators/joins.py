"""Skew-aware joins from a large fact table to a dimension table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.slicing import Slicing


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    slicing: Slicing,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``facts`` to the ``dimension`` row with the same keys.

    As in a salted join, a hot key's dimension row is replicated per slice to spread the key across
    tasks. Both sides may grow with the data, so there is no broadcast hint: Spark decides based on
    size. Columns in ``also_on`` must also match, but do not affect partitioning.
    """
    join_keys = [*slicing.keys, slicing.column]
    aliases = {name: f"_detail_{name}" for name in [*join_keys, *also_on]}
    dim_cols = {name: F.col(alias) for name, alias in aliases.items()}
    conditions = [F.col(name) == dim_cols[name] for name in join_keys]
    # Use between() because Spark would add an equality to the shuffle keys and reshuffle the facts.
    conditions += [
        F.col(name).between(dim_cols[name], dim_cols[name]) for name in also_on
    ]
    replicated = slicing.replicate(dimension).withColumnsRenamed(aliases)
    joined = (
        slicing.tag(facts).join(replicated, conditions, how).drop(*aliases.values())
    )
    return joined if slicing.column in facts.columns else joined.drop(slicing.column)


def with_user_columns(
    transactions: DataFrame,
    users: DataFrame,
    slicing: Slicing | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left join user columns onto transactions, leaving them null for a null or unknown user.

    User columns whose names collide with transaction columns are prefixed with ``user_``.
    """
    slicing = slicing or Slicing.measure(transactions, ["id_user"], [F.col("tx_id")])
    non_key_cols = set(transactions.columns) - {"id_user", *also_on}
    aliases = {name: f"user_{name}" for name in users.columns if name in non_key_cols}
    return lookup_join(
        transactions, users.withColumnsRenamed(aliases), slicing, also_on=also_on
    )
