"""Model persistence.

A model directory contains two Parquet tables: ``trees``, with one row per tree, and ``categories``,
with one row per category in the training data. ``manifest.json`` stores the best rounds, feature
names and threshold. It is written last and serves as the commit marker.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.inputs import CATEGORY_SCHEMA, USER_MODEL_FEATURES
from tillwatch.models.trees import Booster, Ensemble, Node, Tree
from tillwatch.sources import folders, schemas
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.sources.tables import read_table, write_parquet
from tillwatch.workspace import materialize, run_concurrently

# Cap the model size, since it is sent to every task. This is 4x five folds of 1,000 rounds.
MAX_TREES = 20_000


def resolve_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Ensemble:
    """Load the model from ``model_dir`` if given, else from ``model_trees`` in ``data_dir``."""
    if model_dir:
        return load_model(spark, model_dir)
    trees = read_table(spark, data_dir, schemas.MODEL_TREES)
    return Ensemble(boosters_from_table(trees), USER_MODEL_FEATURES)


def boosters_from_table(trees: DataFrame) -> list[Booster]:
    """Collect a table of trees into boosters sorted by fold, regardless of input row order."""
    limited_trees = trees.orderBy("fold", "boost_round").limit(MAX_TREES + 1)
    rows = limited_trees.select(
        "fold", "tree_id", "boost_round", F.to_json("nodes")
    ).collect()
    if not 0 < len(rows) <= MAX_TREES:
        raise ValueError(f"A saved model must have between 1 and {MAX_TREES} trees")
    return [
        Booster(fold, [_parse_tree(*row[1:]) for row in fold_rows])
        for fold, fold_rows in groupby(rows, attrgetter("fold"))
    ]


def boosters_to_table(spark: SparkSession, boosters: Sequence[Booster]) -> DataFrame:
    """Convert boosters to a DataFrame with the ``model_trees`` schema, one row per tree."""
    rows = [
        (
            tree.tree_id,
            booster.fold,
            tree.boost_round,
            [node._asdict() for node in tree.nodes],
        )
        for booster in boosters
        for tree in booster.trees
    ]
    return create_small_dataframe(spark, rows, schemas.TREE_SCHEMA)


def save_model(spark: SparkSession, model: Ensemble, path: str) -> None:
    """Write the model to a directory, overwriting any existing model."""
    manifest = {
        "best_rounds": {booster.fold: len(booster.trees) for booster in model.boosters},
        "inputs": list(model.inputs),
        "threshold": model.threshold,
    }
    # Materialize first: a loaded model may read its categories from the path being overwritten.
    categories = materialize(
        model.categories or create_small_dataframe(spark, [], CATEGORY_SCHEMA)
    )
    folders.write_text(spark, f"{path}/manifest.json", "")
    run_concurrently(
        spark,
        lambda: write_parquet(
            boosters_to_table(spark, model.boosters), f"{path}/trees"
        ),
        lambda: write_parquet(categories, f"{path}/categories"),
    )
    folders.write_text(spark, f"{path}/manifest.json", json.dumps(manifest, indent=2))


def load_model(spark: SparkSession, path: str) -> Ensemble:
    """Load a model written by :func:`save_model`. No training data is needed."""
    manifest_json = folders.read_text(spark, f"{path}/manifest.json")
    if not manifest_json:
        raise FileNotFoundError(f"{path} holds no completely saved model")
    manifest = json.loads(manifest_json)
    trees = spark.read.schema(schemas.TREE_SCHEMA).parquet(f"{path}/trees")
    categories = spark.read.schema(CATEGORY_SCHEMA).parquet(f"{path}/categories")
    boosters = boosters_from_table(trees)
    return Ensemble(boosters, manifest["inputs"], categories, manifest["threshold"])


def _parse_tree(tree_id: int, boost_round: int, nodes_json: str) -> Tree:
    nodes = (Node(**node) for node in json.loads(nodes_json))
    return Tree(tree_id, boost_round, sorted(nodes, key=attrgetter("node")))
