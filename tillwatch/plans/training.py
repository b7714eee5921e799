"""Jobs that prepare training data and fit boosted-tree models."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.basics import apply_threshold
from tillwatch.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    Fit,
    fit_boosters,
)
from tillwatch.models.cross_validation import ALL_FOLDS, cross_validate, deal_users
from tillwatch.models.curves import FITTING, round_aucs
from tillwatch.models.inputs import (
    LABEL,
    USER_MODEL_FEATURES,
    build_category_mapping,
    encode_categories,
    get_feature_columns,
)
from tillwatch.models.scoring import predict_user_labels, score_ensemble
from tillwatch.models.store import load_model, save_model
from tillwatch.models.transaction_model import with_split_roles
from tillwatch.models.trees import Booster
from tillwatch.operators import sampling
from tillwatch.operators.frames import union_labelled
from tillwatch.operators.transaction_features import (
    NUMERIC_TRANSACTION_FEATURES,
    build_transaction_features,
)
from tillwatch.plans.users import (
    EXTRA_FEATURES,
    build_split_features,
    write_user_features,
    build_extended_features,
)
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.sources.tables import read_labels, read_merged_export, write_parquet
from tillwatch.workspace import resolve_job_folder, materialize, run_concurrently

__all__ = [
    "encode_model_inputs",
    "class_weights",
    "stratified_folds",
    "fit_boosted_trees",
    "save_and_reload_model",
    "train_and_label_users",
    "csv_folder_to_predictions",
    "train_with_extra_inputs",
    "cross_validation_report",
    "training_curves",
    "fit_transaction_model",
]

logger = logging.getLogger(__name__)

_METRICS_LOG_FORMAT = (
    "Threshold %(threshold).2f gives out-of-fold F1 %(f1).4f,"
    " precision %(precision).4f and recall %(recall).4f"
)

_NODE_SCHEMA = (
    "boost_round int, node int, feature string, threshold double, categories array<string>,"
    " left_child int, right_child int, cover long, leaf_value double, valid_auc double"
)
_CURVE_SCHEMA = "fold int, boost_round int, n_train long, n_valid long, valid_auc double, best_round int"


def encode_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both splits' 20 features, encoding categories with a saved training-set mapping."""
    train_df = materialize(load_model_features(spark, data_dir))
    test_df = load_model_features(spark, data_dir, "test")
    folder = resolve_job_folder(spark, "encoding", output_dir)
    category_mapping = write_parquet(
        build_category_mapping(train_df), f"{folder}/category_lists"
    )
    return encode_categories(
        union_labelled("split", {"train": train_df, "test": test_df}), category_mapping
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training user's class weight for the boosted trees and the rule tree."""
    return sampling.with_class_weights(read_labels(spark, data_dir), LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training users to five shuffled folds, stratified by label."""
    return sampling.with_folds(read_labels(spark, data_dir), "id_user", LABEL)


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a model with early stopping on the last fold; return nodes and AUC per round."""
    fit = fit_user_model(load_model_features(spark, data_dir), settings)
    save_model(
        spark, fit.model, f"{resolve_job_folder(spark, 'training', output_dir)}/model"
    )
    (fold_fit,) = fit.folds
    nodes = [
        (tree.boost_round, *node, auc)
        for tree, auc in zip(fold_fit.trees, fold_fit.valid_aucs, strict=True)
        for node in tree.nodes
    ]
    return create_small_dataframe(spark, nodes, _NODE_SCHEMA).select(
        "boost_round",
        "node",
        "feature",
        "threshold",
        "categories",
        F.when(F.col("categories").isNotNull(), False).alias("default_left"),
        "left_child",
        "right_child",
        "cover",
        "leaf_value",
        "valid_auc",
        (F.col("boost_round") <= fold_fit.best_round).alias("kept"),
    )


def save_and_reload_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, save and reload a model, then score every user with the original and reloaded models."""
    train_df = materialize(load_model_features(spark, data_dir))
    model = fit_user_model(train_df, settings).model
    path = f"{resolve_job_folder(spark, 'training', output_dir)}/model"
    save_model(spark, model, path)

    users = union_labelled(
        "split",
        {"train": train_df, "test": load_model_features(spark, data_dir, "test")},
    )
    scored_df = score_ensemble(users, model.boosters, users.columns)
    passthrough_columns = ["split", "id_user", LABEL, "prob_fitted"]
    rescored_df = score_ensemble(
        scored_df.withColumnRenamed("prob", "prob_fitted"),
        load_model(spark, path).boosters,
        passthrough_columns,
    )
    return rescored_df.select(
        *passthrough_columns, F.col("prob").alias("prob_reloaded")
    )


def train_and_label_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate five models, tune the F1 threshold out of fold, and label the test users."""
    folder = resolve_job_folder(spark, "training", output_dir)
    return train_and_predict(
        write_user_features(spark, data_dir, folder), folder, settings
    )


def csv_folder_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read a folder with the four raw CSV exports, train a model and write test predictions.

    The result also includes the features that depend on timestamp parsing and row order.
    """
    folder = resolve_job_folder(spark, "training", output_dir)
    output_features = [
        "trans_count",
        "mins_to_first_trans",
        "card_type",
        "transaction_type",
    ]
    features = write_user_features(spark, data_dir, folder)
    return train_and_predict(features, folder, settings, shown=output_features)


def train_with_extra_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and predict, adding email and transaction-level signals and any extra user columns."""
    features = build_extended_features(spark, data_dir)
    folder = resolve_job_folder(spark, "training", output_dir)
    return train_and_predict(
        features,
        folder,
        settings,
        get_feature_columns(features["train"]),
        EXTRA_FEATURES,
    )


def cross_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report five-fold cross-validation metrics per fold; fold 0 covers all out-of-fold scores."""
    cv_result = cross_validate(load_model_features(spark, data_dir), settings=settings)
    folder = resolve_job_folder(spark, "training", output_dir)
    write_parquet(cv_result.out_of_fold, f"{folder}/out_of_fold")
    return cv_result.report()


def training_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute training and validation ROC-AUC for each fold and boosting round.

    Diverging curves indicate overfitting. The trees of all rounds are saved to ``grown_model``.
    """
    users = deal_users(load_model_features(spark, data_dir))
    fit = fit_boosters(
        users, USER_MODEL_FEATURES, LABEL, range(1, sampling.FOLDS + 1), settings
    )
    full_boosters = [Booster(fold_fit.fold, fold_fit.trees) for fold_fit in fit.folds]
    path = f"{resolve_job_folder(spark, 'training', output_dir)}/grown_model"
    save_model(spark, replace(fit.model, boosters=full_boosters), path)
    fold_sizes = Counter(dict(users.groupBy("fold").count().collect()))
    curve_rows = [
        (
            fold_fit.fold,
            boost_round,
            fold_sizes.total() - fold_sizes[fold_fit.fold],
            fold_sizes[fold_fit.fold],
            auc,
            fold_fit.best_round,
        )
        for fold_fit in fit.folds
        for boost_round, auc in enumerate(fold_fit.valid_aucs, 1)
    ]
    return (
        create_small_dataframe(spark, curve_rows, _CURVE_SCHEMA)
        .join(round_aucs(users, full_boosters, LABEL, FITTING), ["fold", "boost_round"])
        .select(
            *["fold", "boost_round", "n_train", "n_valid"],
            F.col("auc").alias("train_auc"),
            "valid_auc",
            (F.col("boost_round") <= F.col("best_round")).alias("kept"),
        )
    )


def fit_transaction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a model on transaction-level features, then score every transaction."""
    merged_df = read_merged_export(spark, data_dir)
    feature_columns = NUMERIC_TRANSACTION_FEATURES
    features = build_transaction_features(merged_df).select(
        "tx_id", "id_user", *feature_columns
    )
    dataset = materialize(with_split_roles(features, merged_df))
    labelled_df = dataset.filter(F.col("label").isNotNull())
    model = fit_boosters(
        labelled_df, feature_columns, "label", [sampling.FOLDS], settings
    ).model
    save_model(
        spark,
        model,
        f"{resolve_job_folder(spark, 'training', output_dir)}/transaction_model",
    )
    passthrough_columns = ["tx_id", "id_user", "role", "label"]
    return score_ensemble(dataset, model.boosters, passthrough_columns).select(
        *passthrough_columns, "prob"
    )


def load_model_features(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return the label and the 20 model features for each user in a split."""
    return build_split_features(spark, data_dir, split).select(
        "id_user", LABEL, *USER_MODEL_FEATURES
    )


def fit_user_model(train: DataFrame, settings: BoostingSettings) -> Fit:
    """Fit one model on user features, holding out the last stratified fold."""
    return fit_boosters(
        deal_users(train), USER_MODEL_FEATURES, LABEL, [sampling.FOLDS], settings
    )


def train_and_predict(
    features: Mapping[str, DataFrame],
    folder: str,
    settings: BoostingSettings,
    inputs: Sequence[str] = USER_MODEL_FEATURES,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Train on stored feature tables and write ``model``, ``training_report`` and ``predictions``.

    Returns every user's score and prediction, plus the feature columns listed in ``shown``.
    """
    spark = features["train"].sparkSession
    cv_result = cross_validate(features["train"], inputs, settings=settings)
    model = cv_result.model
    predictions = materialize(predict_user_labels(features["test"], model))
    report, *_ = run_concurrently(
        spark,
        lambda: write_parquet(cv_result.report(), f"{folder}/training_report"),
        lambda: save_model(spark, model, f"{folder}/model"),
        lambda: write_predictions(predictions, folder),
    )
    overall_metrics = report.filter(F.col("fold") == ALL_FOLDS).first().asDict()
    logger.info(_METRICS_LOG_FORMAT, overall_metrics)
    scores = union_labelled(
        "split", {"train": cv_result.out_of_fold, "test": predictions}
    )
    if shown:
        selected_features = {
            split: df.select("id_user", *shown) for split, df in features.items()
        }
        scores = scores.join(
            union_labelled("split", selected_features), ["split", "id_user"]
        )
    return scores.select(
        "split",
        "id_user",
        *shown,
        "fold",
        "prob",
        F.lit(model.threshold).alias("threshold"),
        apply_threshold(F.col("prob"), model.threshold).alias("predicted"),
    )


def write_predictions(predictions: DataFrame, folder: str) -> DataFrame:
    """Write ``id_user`` and ``is_fraud`` to the ``predictions`` table as CSV with a header."""
    return write_csv(predictions.select("id_user", LABEL), f"{folder}/predictions")
