"""Exploratory data analysis jobs for the training data. They return tables ready for plotting."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.inputs import LABEL
from tillwatch.operators import box_plots, profiling
from tillwatch.operators.frames import preview, union_labelled
from tillwatch.operators.user_features import user_features
from tillwatch.plans.users import read_split, build_split_features
from tillwatch.sources.tables import read_labels, read_transactions, write_parquet
from tillwatch.workspace import (
    resolve_job_folder,
    materialize,
    run_concurrently,
    materialize_to_parquet,
)

__all__ = [
    "explore_training_features",
    "preview_training_features",
    "feature_profile",
    "class_balance",
    "feature_box_stats",
    "approx_box_stats",
    "feature_outliers",
    "fraud_rate_by_category",
    "feature_correlations",
    "top_fraud_correlations",
    "approx_transaction_profile",
]

# Features compared across classes: counts on a linear scale, long-tailed features on a log scale,
# and categorical features by fraud rate.
COUNT_FEATURES = ("fail_count", "unique_cards")
LONG_TAILED_FEATURES = ("total_amount", "mins_to_first_trans", "activity_duration_mins")
CATEGORY_FEATURES = (
    "card_type",
    "transaction_type",
    "match_reg_pay",
    "total_geo_mismatch",
)


def explore_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploration report as Parquet tables and return its summary statistics."""
    job_dir = resolve_job_folder(spark, "exploration", output_dir)
    features = materialize_to_parquet(build_split_features(spark, data_dir))
    sections = {
        "preview": preview,
        "column_profile": profiling.profile_columns,
        "class_balance": partial(profiling.compute_class_distribution, label=LABEL),
        "box_stats": _compute_exact_box_stats,
        "fraud_rates": partial(
            profiling.compute_label_rates, columns=CATEGORY_FEATURES, label=LABEL
        ),
        "correlations": profiling.compute_correlation_matrix,
    }

    def write_section(
        name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, write_parquet(transform(features), f"{job_dir}/{name}")

    report = dict(
        run_concurrently(
            spark, *[partial(write_section, *section) for section in sections.items()]
        )
    )
    top_correlations = profiling.top_correlations_from_matrix(
        report["correlations"], LABEL
    )
    report["top_correlations"] = write_parquet(
        top_correlations, f"{job_dir}/top_correlations"
    )
    return _summarize_report(report)


def preview_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for only the five lowest user IDs."""
    users, transactions = read_split(spark, data_dir)
    is_preview_user = F.col("id_user").isin(
        [row[0] for row in preview(users.select("id_user")).collect()]
    )
    return user_features(
        users.filter(is_preview_user), transactions.filter(is_preview_user)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's shape and each column's type and non-null count."""
    return profiling.profile_columns(build_split_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, percentages and the imbalance ratio used as the fraud class weight."""
    return profiling.compute_class_distribution(read_labels(spark, data_dir), LABEL)


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of five features for legitimate and fraudulent users."""
    return _compute_exact_box_stats(_materialize_distribution_features(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, then exact box plot counts and whiskers relative to them."""
    values = _unpivot_distribution_features(
        _materialize_distribution_features(spark, data_dir)
    )
    return box_plots.box_stats(
        values, box_plots.estimated_quartiles(values, LABEL), LABEL
    )


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users outside their class's box plot whiskers on any of the five features."""
    values = _unpivot_distribution_features(
        _materialize_distribution_features(spark, data_dir)
    )
    outliers = box_plots.outliers(
        values, box_plots.exact_quartiles(values, LABEL), LABEL
    )
    return outliers.select("id_user", "feature", LABEL, "value", "side")


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of four categorical features by fraud rate."""
    return profiling.compute_label_rates(
        build_split_features(spark, data_dir), CATEGORY_FEATURES, LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of all numeric user features and the label, in long format."""
    return profiling.compute_correlation_matrix(build_split_features(spark, data_dir))


def top_fraud_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten user features most positively correlated with fraud."""
    return profiling.compute_top_correlations(
        build_split_features(spark, data_dir), LABEL
    )


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction column's exact completeness and approximate distinct count."""
    return profiling.profile_columns_approx(read_transactions(spark, data_dir))


def _materialize_distribution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_split_features(spark, data_dir)
    return materialize(
        features.select("id_user", LABEL, *COUNT_FEATURES, *LONG_TAILED_FEATURES)
    )


def _unpivot_distribution_features(features: DataFrame) -> DataFrame:
    id_columns = ["id_user", LABEL]
    return box_plots.feature_values(
        features, COUNT_FEATURES, LONG_TAILED_FEATURES, id_columns
    )


def _compute_exact_box_stats(features: DataFrame) -> DataFrame:
    values = _unpivot_distribution_features(features)
    return box_plots.box_stats(values, box_plots.exact_quartiles(values, LABEL), LABEL)


def _summarize_report(report: dict[str, DataFrame]) -> DataFrame:
    def select_summary(
        df: DataFrame, item_col: str, value_col: str, detail: Column | None = None
    ) -> DataFrame:
        return df.select(
            F.col(item_col).cast("string").alias("item"),
            (F.lit("") if detail is None else detail.cast("string")).alias("detail"),
            F.col(value_col).cast("double").alias("value"),
        )

    profile = report["column_profile"]
    shape = profile.agg(F.max("n_rows").alias("rows"), F.max("n_cols").alias("columns"))
    sections = {
        "shape": select_summary(
            shape.unpivot([], None, "item", "value"), "item", "value"
        ),
        "non_null": select_summary(profile, "column_name", "non_null"),
        "class_pct": select_summary(report["class_balance"], LABEL, "pct"),
        "median": select_summary(
            report["box_stats"], "feature", "median", F.col(LABEL)
        ),
        "fraud_pct": select_summary(
            report["fraud_rates"], "feature", "rate_pct", F.col("value")
        ),
        "top_corr": select_summary(report["top_correlations"], "feature", "corr"),
    }
    return union_labelled("section", sections)
