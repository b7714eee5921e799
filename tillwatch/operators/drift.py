"""Feature distribution drift between training data and new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import column
from tillwatch.operators.frames import project, union_labelled
from tillwatch.operators.running import with_running_totals, cumulative_sum
from tillwatch.operators.slicing import Slicing
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.workspace import materialize

# Compare values at this precision so that floating-point noise is not reported as drift.
DECIMALS = 6

_DRIFT_SCHEMA = "feature string, train_mean double, test_mean double, distance double, n_unseen long"


def compute_feature_drift(
    train: DataFrame,
    test: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return each feature's train and test means, ``distance`` in [0, 1] and unseen test row count.

    For numeric features, the distance is the Kolmogorov-Smirnov statistic, with nulls sorted first,
    and a value is unseen if it is outside the training range. For categorical features, it is the
    total variation distance, with null as a category, and a non-null value is unseen if it is
    absent from the training data. All metrics are exact, and null if either input is empty.
    """
    spark = train.sparkSession
    names = [*numeric_cols, *categorical_cols]
    df = union_labelled(
        "_split", {"train": project(train, names), "test": project(test, names)}
    )
    df, is_train = materialize(df), F.col("_split") == "train"
    splits = {"train": is_train, "test": ~is_train}
    counts = [F.count_if(mask).alias(split) for split, mask in splits.items()]
    n_train, n_test = df.agg(*counts).first()
    if not (n_train and n_test):
        return create_small_dataframe(
            spark, [(name, *[None] * 4) for name in names], _DRIFT_SCHEMA
        )

    def unpivot(features: Sequence[str], data_type: str) -> DataFrame:
        typed = df.select(
            "_split", *[column(name).cast(data_type) for name in features]
        )
        return typed.unpivot("_split", None, "feature", "value")

    def proportion_diff(train_count_col: str, test_count_col: str) -> Column:
        return F.abs(F.col(train_count_col) / n_train - F.col(test_count_col) / n_test)

    def count_unseen(condition: Column) -> Column:
        is_unseen = condition & F.col("value").isNotNull() & (F.col("train") == 0)
        return F.sum(F.when(is_unseen, F.col("test")).otherwise(0)).alias("n_unseen")

    report = create_small_dataframe(spark, [], _DRIFT_SCHEMA)
    if numeric_cols:
        value = F.col("value")
        long_form = unpivot(numeric_cols, "double")
        means = [
            F.avg(F.when(mask, value)).alias(f"{split}_mean")
            for split, mask in splits.items()
        ]
        rounded = F.round(value, DECIMALS).alias("value")
        value_counts = materialize(long_form.groupBy("feature", rounded).agg(*counts))
        running_counts = {
            f"{split}_so_far": cumulative_sum(F.col(split)) for split in splits
        }
        cumulative = with_running_totals(
            value_counts,
            Slicing.measure(value_counts, ["feature"], [value]),
            running_counts,
        )
        distances = cumulative.groupBy("feature").agg(
            F.max(proportion_diff(*running_counts)).alias("distance"),
            count_unseen(F.col("train_so_far").isin(0, n_train)),
        )
        report = report.unionByName(
            long_form.groupBy("feature").agg(*means).join(distances, "feature")
        )
    if categorical_cols:
        value_counts = (
            unpivot(categorical_cols, "string").groupBy("feature", "value").agg(*counts)
        )
        distance = F.least(F.sum(proportion_diff(*splits)) / 2, F.lit(1.0)).alias(
            "distance"
        )
        distances = value_counts.groupBy("feature").agg(
            distance, count_unseen(F.lit(True))
        )
        report = report.unionByName(distances, allowMissingColumns=True)
    return report
