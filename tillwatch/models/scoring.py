"""Batch scoring with boosted trees. All models are evaluated in one pass, without a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillwatch.functions.basics import apply_threshold, sigmoid
from tillwatch.models.batches import (
    INPUTS,
    FeatureBatch,
    pack_features,
    rebatch,
    matrix_to_list_array,
)
from tillwatch.models.inputs import LABEL
from tillwatch.models.trees import Booster, Ensemble, get_used_features


def score_by_fold(
    df: DataFrame, boosters: Sequence[Booster], keep: Sequence[str]
) -> DataFrame:
    """Return one ``(*keep, fold, margin, prob)`` row per input row and booster."""
    folds = F.lit([booster.fold for booster in boosters]).alias("fold")
    return (
        _predict_margins(df, boosters, keep)
        .select(*keep, F.inline(F.arrays_zip(folds, F.col("margins").alias("margin"))))
        .withColumn("prob", sigmoid(F.col("margin")))
    )


def score_ensemble(
    df: DataFrame, boosters: Sequence[Booster], keep: Sequence[str]
) -> DataFrame:
    """Return ``(*keep, prob, prob_min, prob_max)``: the mean, min and max booster probability."""
    probabilities = [sigmoid(F.col("margins")[i]) for i in range(len(boosters))]
    return _predict_margins(df, boosters, keep).select(
        *keep,
        (sum(probabilities) / len(boosters)).alias("prob"),
        F.array_min(F.array(probabilities)).alias("prob_min"),
        F.array_max(F.array(probabilities)).alias("prob_max"),
    )


def predict_user_labels(
    features: DataFrame, model: Ensemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id_user, *keep, prob, threshold, is_fraud)``. The model must have a threshold."""
    return score_ensemble(features, model.boosters, ["id_user", *keep]).select(
        "id_user",
        *keep,
        "prob",
        F.lit(model.threshold).alias("threshold"),
        apply_threshold(F.col("prob"), model.threshold).alias(LABEL),
    )


def _predict_margins(
    df: DataFrame, boosters: Sequence[Booster], keep: Sequence[str]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            features = FeatureBatch(batch)
            margins = np.column_stack(
                [features.margins(booster) for booster in boosters]
            )
            yield batch.drop_columns(INPUTS).append_column(
                "margins", matrix_to_list_array(margins)
            )

    packed = pack_features(df, get_used_features(boosters), keep)
    return packed.mapInArrow(
        score_batches, packed.schema[:-1].add("margins", ArrayType(DoubleType()))
    )
