"""Graph analysis of users linked by shared cards.

A card with many users is never expanded into all user pairs. It is modelled either as a star
centred on one representative user or as an intermediate vertex in a bipartite user-card graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.graphs import (
    connected_components,
    find_nearest_sources,
    slice_by_key,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import Scratch, materialize_to_parquet

# Users and cards share one vertex ID space. Users keep their ID, and cards get this prefix.
_CARD_PREFIX = "card "


def find_card_rings(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each transacting user to a ring: a connected component of users sharing cards.

    Each ring is identified by its lowest user ID and includes counts of its users, its cards, and
    its members labelled as fraud in ``users``.
    """
    with Scratch() as scratch:
        user_cards = scratch.store(_build_user_card_edges(transactions))
        edges = user_cards.filter(F.col("card").isNotNull())
        representatives = scratch.store(_select_card_representatives(edges))
        card_counts = representatives.groupBy(F.col("anchor").alias("id_user")).count()
        members = materialize_to_parquet(
            user_cards.select("id_user")
            .distinct()
            .join(_find_user_components(edges, representatives), "id_user", "left")
            .join(card_counts, "id_user", "left")
            .join(users.select("id_user", "is_fraud"), "id_user", "left")
            .withColumn("component", F.coalesce("component", "id_user"))
        )
    rings = members.groupBy("component").agg(
        F.min("id_user").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.zeroifnull(F.sum("count")).alias("ring_cards"),
        F.count_if(F.col("is_fraud") == 1).alias("ring_fraud_users"),
    )
    members = members.select("id_user", "component")
    return lookup_join(members, rings, slice_by_key(members, "component")).drop(
        "component"
    )


def compute_hops_to_fraud(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find each reachable user's nearest fraud user and hop count, breaking ties by lowest ID."""
    user_vertex = F.col("id_user").cast("string")
    card_vertex = F.concat(F.lit(_CARD_PREFIX), "card")
    fraud_users = (
        users.filter(F.col("is_fraud") == 1)
        .select(user_vertex, "id_user")
        .toDF("vertex", "source")
    )
    with Scratch() as scratch:
        edges = scratch.store(
            _build_user_card_edges(transactions).filter(F.col("card").isNotNull())
        )
        shared_cards = (
            edges.groupBy("card").count().filter(F.col("count") > 1).select("card")
        )
        shared_edges = lookup_join(
            edges, shared_cards, slice_by_key(edges, "card"), "left_semi"
        )
        distances = find_nearest_sources(
            shared_edges.select(user_vertex.alias("a"), card_vertex.alias("b")),
            fraud_users,
        )
    return distances.filter(~F.col("vertex").startswith(_CARD_PREFIX)).select(
        F.col("vertex").try_cast("long").alias("id_user"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        F.col("source").alias("nearest_fraud_user"),
    )


def _build_user_card_edges(transactions: DataFrame) -> DataFrame:
    """Return distinct user-card pairs. Null cards are kept so users without a card still appear."""
    edges = transactions.select("id_user", F.col("card_mask_hash").alias("card"))
    return edges.filter(F.col("id_user").isNotNull()).distinct()


def _select_card_representatives(edges: DataFrame) -> DataFrame:
    """Return each card's user count and the representative user that the others merge into."""
    return edges.groupBy("card").agg(
        F.min_by("id_user", F.xxhash64("id_user")).alias("anchor"),
        F.count("*").alias("users"),
    )


def _find_user_components(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Find connected components by linking each shared card's users to its representative."""
    shared_edges = lookup_join(
        edges,
        representatives.filter(F.col("users") > 1),
        slice_by_key(edges, "card"),
        "inner",
    )
    user_edges = shared_edges.select("id_user", "anchor").toDF("a", "b")
    return connected_components(user_edges).toDF("id_user", "component")
