"""Jobs that score users with a saved ensemble and evaluate its performance.

The ensemble is loaded from ``model_trees`` in ``data_dir``, or from training output in ``model_dir``.
Metrics on training users are optimistically biased; use cross-validation for out-of-sample estimates.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.basics import apply_threshold
from tillwatch.models.curves import round_aucs, stopping_rounds
from tillwatch.models.inputs import CATEGORICAL_FEATURES, LABEL, USER_MODEL_FEATURES
from tillwatch.models.scoring import score_by_fold, predict_user_labels, score_ensemble
from tillwatch.models.store import resolve_model
from tillwatch.models.trees import Ensemble
from tillwatch.operators import metrics, replay
from tillwatch.operators.drift import compute_feature_drift
from tillwatch.operators.profiling import unpivot_categories
from tillwatch.operators.user_features import NUMERIC_USER_FEATURES
from tillwatch.plans.training import load_model_features, write_predictions
from tillwatch.plans.users import read_split, build_extended_features
from tillwatch.sources.literals import pad_groups
from tillwatch.sources.schemas import SPLITS
from tillwatch.workspace import resolve_job_folder, materialize

__all__ = [
    "score_users",
    "ensemble_scores",
    "label_users_with_saved_model",
    "roc_auc_by_fold",
    "approx_roc_auc",
    "auc_by_round",
    "early_stopping_round",
    "classification_metrics",
    "threshold_sweep",
    "best_threshold",
    "metrics_by_segment",
    "backtest_fraud_alerts",
    "train_test_drift",
]


def score_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each test user's margin and probability from each fold model."""
    model = resolve_model(spark, data_dir, model_dir)
    return score_by_fold(
        load_model_features(spark, data_dir, "test"), model.boosters, ["id_user"]
    )


def ensemble_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each labelled user's mean, min and max fraud probability across the fold models."""
    model = resolve_model(spark, data_dir, model_dir)
    return score_ensemble(
        load_model_features(spark, data_dir), model.boosters, ["id_user", LABEL]
    )


def label_users_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict and write test user labels using the saved ensemble and its tuned threshold."""
    model = load_tuned_model(spark, data_dir, model_dir)
    test_features = load_model_features(spark, data_dir, "test")
    if not set(model.inputs) <= set(test_features.columns):
        test_features = build_extended_features(spark, data_dir)["test"]
    predictions = materialize(predict_user_labels(test_features, model))
    write_predictions(predictions, resolve_job_folder(spark, "labels", output_dir))
    return predictions


def roc_auc_by_fold(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each fold model's exact ROC-AUC on all labelled users."""
    scores = _score_labelled_folds(spark, data_dir, model_dir)
    return metrics.roc_auc(scores, LABEL, "margin", ["fold"])


def approx_roc_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Approximate the ensemble's ROC-AUC with guaranteed bounds, without sorting the scores."""
    return metrics.roc_auc_interval(
        ensemble_scores(spark, data_dir, model_dir), LABEL, "prob"
    )


def auc_by_round(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each fold model's exact ROC-AUC on the labelled users after every boosting round."""
    model = resolve_model(spark, data_dir, model_dir)
    return round_aucs(
        materialize(load_model_features(spark, data_dir)), model.boosters, LABEL
    )


def early_stopping_round(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find each fold model's best round count by early stopping on ROC-AUC (patience of 50)."""
    return stopping_rounds(auc_by_round(spark, data_dir, model_dir))


def classification_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per fold at the default threshold."""
    predicted_label = apply_threshold(F.col("prob"), metrics.DEFAULT_THRESHOLD)
    predictions = _score_labelled_folds(spark, data_dir, model_dir).withColumn(
        "predicted", predicted_label
    )
    return metrics.confusion_metrics(predictions, LABEL, "predicted", ["fold"])


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the ensemble's precision, recall and F1 at each of 40 decision thresholds."""
    return metrics.sweep_thresholds(
        ensemble_scores(spark, data_dir, model_dir), LABEL, "prob"
    )


def best_threshold(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the decision threshold that maximizes F1, with its precision and recall."""
    return metrics.select_best_threshold(
        ensemble_scores(spark, data_dir, model_dir), LABEL, "prob"
    )


def metrics_by_segment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the tuned ensemble's precision, recall and F1 for each categorical feature value."""
    predictions = predict_with_tuned_model(
        spark, data_dir, model_dir, CATEGORICAL_FEATURES
    )
    segments = unpivot_categories(
        predictions, CATEGORICAL_FEATURES, [LABEL, "model_label"]
    )
    return (
        metrics.confusion_metrics(segments, LABEL, "model_label", ["feature", "value"])
        .withColumn("n", F.expr("tp + fp + fn + tn"))
        .select("feature", "value", "n", "tp", "fp", "fn", "precision", "recall", "f1")
    )


def backtest_fraud_alerts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the tuned ensemble, returning each user's first alert and the amount paid after it.

    Each transaction is scored on point-in-time user features up to and including that transaction.
    """
    model = load_tuned_model(spark, data_dir, model_dir)
    users, transactions = read_split(spark, data_dir)
    feature_snapshots = replay.compute_features_per_attempt(users, transactions)
    scores = score_ensemble(
        feature_snapshots, model.boosters, ["id_user", "tx_id", "trans_count", "paid"]
    )
    alerts = replay.summarize_alerts(materialize(scores), model.threshold)
    return (
        users.select("id_user", LABEL)
        .join(alerts, "id_user", "left")
        .fillna(0, ["n_alerts"])
    )


def train_test_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure feature and score drift between the training and test users."""
    model = resolve_model(spark, data_dir, model_dir)
    train, test = (
        score_ensemble(
            load_model_features(spark, data_dir, split),
            model.boosters,
            USER_MODEL_FEATURES,
        )
        for split in SPLITS
    )
    return compute_feature_drift(
        train, test, [*NUMERIC_USER_FEATURES, "prob"], CATEGORICAL_FEATURES
    )


def load_tuned_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Ensemble:
    """Load the saved ensemble, tuning a threshold on the training users if it has none."""
    model = resolve_model(spark, data_dir, model_dir)
    if model.threshold is not None:
        return model
    scores = score_ensemble(
        load_model_features(spark, data_dir), model.boosters, [LABEL]
    )
    return replace(model, threshold=metrics.tune_threshold(scores, LABEL, "prob"))


def predict_with_tuned_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, keep: Sequence[str]
) -> DataFrame:
    """Predict ``model_label`` for training users at the tuned threshold, retaining ``keep`` columns."""
    model = resolve_model(spark, data_dir, model_dir)
    features = load_model_features(spark, data_dir)
    scores = materialize(
        score_ensemble(features, model.boosters, ["id_user", LABEL, *keep])
    )
    threshold = model.threshold or metrics.tune_threshold(scores, LABEL, "prob")
    return scores.withColumn("model_label", apply_threshold(F.col("prob"), threshold))


def _score_labelled_folds(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    boosters = resolve_model(spark, data_dir, model_dir).boosters
    scores = score_by_fold(load_model_features(spark, data_dir), boosters, [LABEL])
    return pad_groups(scores, ["fold"], [[booster.fold] for booster in boosters])
