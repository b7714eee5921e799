"""Shared test helpers: table comparisons and simple, unoptimized reference implementations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.definitions import load_sql_definition


@contextmanager
def override_spark_conf(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir, name) -> pa.Table:
    return run_sql(data_dir, load_sql_definition(name))


def collect_records(table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table, *keys) -> dict:
    rows = collect_records(table)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        collect_records(actual.sort_by(sort_keys)),
        collect_records(expected.sort_by(sort_keys)),
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def pairwise_auc(labelled_scores):
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    labelled_scores = list(labelled_scores)
    positive_scores = [score for label, score in labelled_scores if label == 1]
    negative_scores = [score for label, score in labelled_scores if label == 0]
    if not positive_scores or not negative_scores:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def goes_left(node, row):
    value = row[node.feature]
    if node.categories is not None:
        return value in node.categories
    return value is not None and value <= node.threshold


def trace_decision_path(tree, row):
    """Return the nodes on a row's decision path, from root to leaf."""
    path = [tree.nodes[0]]
    while not (node := path[-1]).is_leaf:
        path.append(
            tree.nodes[node.left_child if goes_left(node, row) else node.right_child]
        )
    return path


def reference_margin(trees, row):
    margin = 0.0
    for tree in trees:
        margin += trace_decision_path(tree, row)[-1].leaf_value
    return margin


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
