"""Train/validation split for the transaction-level model, grouped by user to prevent leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import with_user_columns
from tillwatch.operators.sampling import FOLDS, with_folds
from tillwatch.operators.slicing import Slicing
from tillwatch.workspace import materialize


def with_split_roles(features: DataFrame, merged: DataFrame) -> DataFrame:
    """Add the user's ``label``, ``fold`` and split ``role`` to each transaction.

    A user's label is the maximum ``is_fraud`` over their rows in ``merged``. The role is ``valid``
    for the last fold (a stratified fifth of the users), ``fit`` for other labelled users, and
    ``unlabelled`` for the rest.
    """
    labels = (
        merged.filter(F.col("id_user").isNotNull() & F.col("is_fraud").isNotNull())
        .groupBy("id_user")
        .agg(F.max("is_fraud").alias("label"))
    )
    users = with_folds(materialize(labels), "id_user", "label")
    user_slicing = Slicing.measure(merged, ["id_user"], [F.col("tx_id")])
    fold = F.col("fold")
    role = (
        F.when(fold.isNull(), "unlabelled")
        .when(fold == FOLDS, "valid")
        .otherwise("fit")
    )
    return with_user_columns(features, users, user_slicing).withColumn("role", role)
