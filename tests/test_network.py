"""Tests card rings and hop counts against reference SQL on graphs with long chains and hot keys."""

import random

import pytest

from tests import awkward_data
from tests.support import assert_same_rows, run_sql_definition
from tillwatch import workspace
from tillwatch.operators.network import find_card_rings, compute_hops_to_fraud
from tillwatch.sources.schemas import TRANSACTION_SCHEMA, USER_SCHEMA
from tillwatch.sources.tables import read_transactions, read_users


def write_network(data_dir, edges, fraud_ids):
    users = {user for user, _ in edges if user is not None} | set(fraud_ids)
    labelled_users = [
        {"id_user": user, "is_fraud": int(user in fraud_ids)} for user in users
    ]
    transactions = [
        {"tx_id": tx_id, "id_user": user, "card_mask_hash": card}
        for tx_id, (user, card) in enumerate(edges)
    ]
    tables = {
        "train_users": awkward_data.table(labelled_users, USER_SCHEMA),
        "test_users": awkward_data.table(labelled_users, USER_SCHEMA[:-1]),
        "train_transactions": awkward_data.table(transactions, TRANSACTION_SCHEMA),
        "test_transactions": awkward_data.table([], TRANSACTION_SCHEMA),
    }
    awkward_data.write_tables(data_dir, tables)
    return str(data_dir)


def inputs(spark, data_dir):
    return read_transactions(spark, data_dir), read_users(spark, data_dir)


@pytest.fixture(scope="module")
def chains_dir(tmp_path_factory):
    """Write a 401-user chain with fraud at each end, a hub card with branches and random rings."""
    rng = random.Random(5)
    edges = [(user + step, f"chain{user}") for user in range(400) for step in (0, 1)]
    edges += [(user, "wallet") for user in [3, *range(1000, 1100)]]
    edges += [
        (user + step, f"tail{user}") for user in range(1099, 1130) for step in (0, 1, 2)
    ]
    edges += [
        (rng.randrange(2000, 2200), f"card{rng.randrange(200)}") for _ in range(220)
    ]
    edges += [(None, "wallet"), (None, "orphan"), (5000, None), (5001, None)]
    return write_network(
        tmp_path_factory.mktemp("chains"), edges, {0, 400, 2000, 2001, 9999}
    )


def test_card_rings_match_sql_on_long_chains(spark, chains_dir):
    expected = run_sql_definition(chains_dir, "card_sharing_rings")
    assert_same_rows(find_card_rings(*inputs(spark, chains_dir)), expected)


def test_hops_match_sql_on_long_chains(spark, chains_dir):
    expected = run_sql_definition(chains_dir, "hops_to_known_fraud").drop_null()
    assert max(expected["hops"].to_pylist()) == 200
    assert_same_rows(compute_hops_to_fraud(*inputs(spark, chains_dir)), expected)


def test_hops_match_sql_with_hot_card(spark, tmp_path, tiny_slices):
    edges = [
        (user + step, f"card{user}")
        for user in [0, 1, 2, 10, 11, 12]
        for step in (0, 1)
    ]
    edges += [(user, "card2") for user in range(100, 140)]
    data_dir = write_network(tmp_path, edges, {0, 10})
    actual = compute_hops_to_fraud(*inputs(spark, data_dir))
    assert_same_rows(
        actual, run_sql_definition(data_dir, "hops_to_known_fraud").drop_null()
    )


def test_long_chain_bounds_job_count_and_cleans_up_intermediates(
    spark, tmp_path, monkeypatch
):
    chain = spark.range(19_998).selectExpr(
        "(id + 1) DIV 2 AS id_user", "string(id DIV 2) AS card_mask_hash"
    )
    users = spark.range(1).selectExpr("id AS id_user", "1 AS is_fraud")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    spark.sparkContext.setJobGroup("long chain", "")
    actual = compute_hops_to_fraud(chain, users).collect()
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 1_000
    )
    assert sorted(actual) == [(user, user, 0) for user in range(10_000)]
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_users_without_shared_cards_form_singleton_rings(spark, tmp_path):
    data_dir = write_network(tmp_path, [(1, "a"), (1, "b"), (2, None)], set())
    rings = find_card_rings(*inputs(spark, data_dir))
    assert sorted(rings.collect()) == [(1, 1, 1, 2, 0), (2, 2, 1, 0, 0)]
    assert compute_hops_to_fraud(*inputs(spark, data_dir)).isEmpty()
