"""Connected components and shortest-path distances for arbitrary graphs.

Both algorithms contract the graph iteratively, so a long chain needs a logarithmic number of
iterations. Intermediate results are written to the shared directory and deleted once no longer
needed. Joins are sliced to handle skew, since one vertex can have a large share of the edges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.frames import union_all
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slicing import Slicing
from tillwatch.workspace import Scratch, materialize_to_parquet

# A vertex of at most this degree may be replaced with shortcut edges between its neighbours.
_MAX_BYPASSED_DEGREE = 6

# Tombstone length for deleted edges. It is lower than any real length, so min() selects it.
_DELETED = -1


def slice_by_key(df: DataFrame, key: str, num_rows: int | None = None) -> Slicing:
    """Compute the slicing for joining a DataFrame of distinct rows on ``key``."""
    return Slicing.measure(df, [key], [F.xxhash64(*df.columns)], num_rows)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with its component's representative.

    Uses randomized contraction, following Bögeholz, Brand and Todor (2020): each vertex merges
    into its lowest-hash neighbour, unless its own hash is lower. Chains shrink by a large fraction
    per iteration, so each iteration is cheaper than the last. The result is materialized.
    """
    with Scratch() as scratch:
        contractions = []
        edges = scratch.store(_normalize_edges(edges))
        while num_edges := edges.count():
            merges = scratch.store(_find_min_hash_neighbours(edges))
            contractions.append((merges, num_edges))
            relabelled, slice_specs = edges, [
                ([key], [F.xxhash64("a", "b")]) for key in ("a", "b")
            ]
            for slicing in Slicing.measure_together(edges, slice_specs, num_edges):
                (key,) = slicing.keys
                relabelled = lookup_join(
                    relabelled, merges.toDF(key, f"new_{key}"), slicing
                )
            contracted = _normalize_edges(
                relabelled.select("new_a", "new_b").toDF("a", "b")
            )
            edges = scratch.store(contracted, replacing=edges)

        labels = (
            contractions.pop()[0] if contractions else edges.toDF("vertex", "component")
        )
        for merges, num_edges in reversed(contractions):
            component_slicing = slice_by_key(merges, "component", num_edges)
            joined = lookup_join(
                merges, labels.toDF("component", "final"), component_slicing
            )
            labels = joined.select(
                "vertex", F.coalesce("final", "component").alias("component")
            )
        return materialize_to_parquet(labels)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(vertex, distance, source)`` with the nearest source of each reachable vertex.

    ``edges`` holds undirected edges ``(a, b)``, and ``sources`` has one ``(vertex, source)`` row
    per source. Distance ties are broken by the lowest ``source``.

    Each iteration relaxes all edges, which converges quickly in dense regions of the graph. It also
    bypasses low-degree vertices with distance-preserving shortcut edges, which shrinks sparse
    regions. After convergence, the bypassed vertices are resolved in reverse order.
    """
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    directed_edges = _normalize_edges(edges).select(
        F.inline(directions), F.lit(1).cast("long").alias("length")
    )
    zero_distance = F.struct(F.lit(0).cast("long").alias("distance"), "source")
    with Scratch() as scratch:
        edges = scratch.store(directed_edges)
        state = remaining = scratch.store(
            sources.select("vertex", zero_distance.alias("nearest"))
        )
        bypassed = []
        for step in count():
            slicing = slice_by_key(edges, "a")
            state = scratch.store(
                _relax_vertices(remaining, edges, slicing, step), replacing=state
            )
            if state.filter("improved").isEmpty():
                break
            remaining = state.filter(~F.col("leaves")).select("vertex", "nearest")
            bypassed.append(
                scratch.store(_with_neighbours(state.filter("leaves"), edges, slicing))
            )
            edges = scratch.store(
                _add_shortcut_edges(edges, bypassed[-1]), replacing=edges
            )

        resolved = [state.select("vertex", "nearest")]
        for vertices in reversed(bypassed):
            resolved.append(
                scratch.store(_resolve_bypassed_vertices(vertices, union_all(resolved)))
            )
        reachable = union_all(resolved).filter(F.col("nearest").isNotNull())
        return materialize_to_parquet(reachable.select("vertex", "nearest.*"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("vertex"),
            F.when(hash_a < hash_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("candidate"),
            F.least(hash_a, hash_b).alias("hash"),
        )
        .groupBy("vertex")
        .agg(F.min_by("candidate", "hash").alias("component"))
    )


def _propagate_distance() -> Column:
    """Return ``nearest`` with the edge length added to its distance, or null if it is null."""
    distance = (F.col("nearest.distance") + F.col("length")).alias("distance")
    return F.when(F.col("nearest").isNotNull(), F.struct(distance, "nearest.source"))


def _relax_vertices(
    vertices: DataFrame, edges: DataFrame, slicing: Slicing, step: int
) -> DataFrame:
    """Update each vertex's ``nearest`` source and flag whether it ``improved``.

    ``leaves`` marks the vertices to bypass. Among adjacent candidates, only the one with the lowest
    pseudo-random priority is bypassed.
    """
    degrees = edges.groupBy(F.col("a").alias("vertex")).count()
    priority = F.struct(F.xxhash64("vertex", F.lit(step)).alias("ticket"), "vertex")
    vertices = vertices.join(degrees, "vertex", "full").select(
        "vertex",
        "nearest",
        F.when(F.col("count") <= _MAX_BYPASSED_DEGREE, priority).alias("draw"),
    )
    messages = (
        lookup_join(edges, vertices.withColumnRenamed("vertex", "a"), slicing)
        .groupBy(F.col("b").alias("vertex"))
        .agg(F.min(_propagate_distance()).alias("offer"), F.min("draw").alias("rival"))
    )
    nearest = F.least("nearest", "offer")
    return vertices.join(messages, "vertex", "left").select(
        "vertex",
        nearest.alias("nearest"),
        (~nearest.eqNullSafe(F.col("nearest"))).alias("improved"),
        F.coalesce(F.col("draw") == F.least("draw", "rival"), F.lit(False)).alias(
            "leaves"
        ),
    )


def _with_neighbours(
    vertices: DataFrame, edges: DataFrame, slicing: Slicing
) -> DataFrame:
    return (
        lookup_join(
            edges,
            vertices.select(F.col("vertex").alias("a"), "nearest"),
            slicing,
            "inner",
        )
        .groupBy(F.col("a").alias("vertex"), "nearest")
        .agg(F.collect_list(F.struct("b", "length")).alias("neighbours"))
    )


def _add_shortcut_edges(edges: DataFrame, bypassed: DataFrame) -> DataFrame:
    """Replace the edges of each bypassed vertex with shortcut edges between its neighbours."""
    incident_edges = bypassed.select(
        "vertex", "neighbours", F.inline("neighbours").alias("a", "first_leg")
    )
    shortcuts = incident_edges.select("a", "first_leg", F.inline("neighbours")).filter(
        "a != b"
    )
    return (
        edges.union(shortcuts.select("a", "b", F.expr("first_leg + length")))
        .union(incident_edges.select("vertex", "a", F.lit(_DELETED)))
        .union(incident_edges.select("a", "vertex", F.lit(_DELETED)))
        .groupBy("a", "b")
        .agg(F.min("length").alias("length"))
        .filter(F.col("length") != _DELETED)
    )


def _resolve_bypassed_vertices(bypassed: DataFrame, resolved: DataFrame) -> DataFrame:
    edges = bypassed.select(
        "vertex", F.col("nearest").alias("own"), F.inline("neighbours")
    )
    return (
        lookup_join(
            edges, resolved.withColumnRenamed("vertex", "b"), slice_by_key(edges, "b")
        )
        .groupBy("vertex")
        .agg(F.min(F.least("own", _propagate_distance())).alias("nearest"))
    )
